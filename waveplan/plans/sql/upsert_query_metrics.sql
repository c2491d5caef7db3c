WITH landed_accesses AS (SELECT * FROM access_history WHERE loaded_at <= '2024-03-25 12:00:00'),
landed_queries AS (SELECT * FROM query_history WHERE loaded_at <= '2024-03-25 12:00:00'),
earlier AS (
    WITH run AS (SELECT * REPLACE (TIMESTAMP '2024-03-25 12:00:00' AS run_time) FROM ${default_run}),
    access_history AS (FROM landed_accesses),
    query_history AS (FROM landed_queries)
    SELECT * FROM ${query_metrics}
)
SELECT
    database_name, schema_name, object_name, object_type,
    CASE
        WHEN earlier.total_queries_90d IS NULL THEN 'insert'
        WHEN later.total_queries_90d IS NULL THEN 'delete'
        WHEN earlier IS DISTINCT FROM later THEN 'update'
        ELSE 'unchanged'
    END AS change_kind,
    earlier.total_queries_90d AS old_queries, later.total_queries_90d AS new_queries,
    earlier.distinct_users_90d AS old_users, later.distinct_users_90d AS new_users
FROM earlier FULL JOIN ${query_metrics} later USING (database_name, schema_name, object_name, object_type)
