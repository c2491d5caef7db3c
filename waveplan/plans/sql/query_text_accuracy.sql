WITH logged AS (SELECT DISTINCT query_id, full_name, 1 AS in_log FROM ${kept_entries} WHERE query_id IS NOT NULL),
derived AS (
    WITH access_history AS (SELECT *, NULL::TIMESTAMP AS loaded_at FROM ${usage_from_query_text})
    SELECT DISTINCT query_id, full_name, 1 AS in_text FROM ${kept_entries}
)
SELECT
    string_split(full_name, '.')[1] AS database_name,
    count(in_log) AS logged_reads, count(in_text) AS derived_reads, count(in_log + in_text) AS agreed_reads,
    agreed_reads / nullif(logged_reads, 0) AS share_found,
    agreed_reads / nullif(derived_reads, 0) AS share_confirmed
FROM logged FULL JOIN derived USING (query_id, full_name)
GROUP BY database_name
