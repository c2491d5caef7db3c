WITH reads AS (
    SELECT
        *,
        regexp_extract_all(logged_name, '[^."]+|"(?:[^"]|"")+"') AS written,
        [if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece) FOR piece IN written] AS pieces
    FROM ${log_entries}
    WHERE outcome IN ('kept', 'bad_name')
), objects AS (
    SELECT
        pieces[1] AS database_name, pieces[2] AS schema_name, pieces[3] AS object_name, object_type,
        count(DISTINCT query_id) AS total_queries_90d, count(DISTINCT user_name) AS distinct_users_90d
    FROM reads
    WHERE len(written) = 3 AND array_to_string(written, '.') = logged_name
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT referencing_object_name) FROM object_dependencies
    WHERE upper(referenced_database) = upper(database_name) AND upper(referenced_schema) = upper(schema_name)
        AND upper(referenced_object_name) = upper(object_name)
) AS downstream_object_count
FROM objects
