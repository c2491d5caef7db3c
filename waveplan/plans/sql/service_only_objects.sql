WITH run AS (SELECT * REPLACE (true AS all_accounts) FROM ${default_run})
SELECT
    database_name, schema_name, object_name, object_type,
    count(DISTINCT query_id) AS queries,
    count(DISTINCT user_name) AS accounts,
    string_agg(DISTINCT user_name, ', ' ORDER BY user_name) AS accounts_list,
    max(query_start_time) AS last_used_at
FROM ${kept_entries}
WHERE user_name IS NOT NULL
GROUP BY ALL
HAVING bool_and(by_machine)
