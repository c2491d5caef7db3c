SELECT
    user_name, migration_wave,
    count(DISTINCT full_name) AS objects,
    count(DISTINCT query_id) AS queries,
    max(query_start_time) AS last_used_at,
    first(full_name ORDER BY object_queries DESC, full_name) AS top_object
FROM (
    SELECT *, count(DISTINCT query_id) OVER (PARTITION BY user_name, full_name) AS object_queries
    FROM ${kept_entries} JOIN ${planned_objects} USING (full_name)
)
GROUP BY ALL
