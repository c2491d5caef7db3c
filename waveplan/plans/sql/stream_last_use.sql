SELECT
    database_name, schema_name, object_name, object_type,
    min(query_start_time) AS first_used_at,
    max(query_start_time) AS last_used_at,
    first(user_name ORDER BY query_start_time DESC, user_name) AS last_user,
    DATE '2024-04-01' - max(query_start_time)::DATE AS days_since_last_use
FROM ${all_time_entries}
GROUP BY ALL
