SELECT
    query_start_time::DATE - to_days(back::INTEGER) AS window_start, database_name, schema_name,
    count(*) AS accesses, count(DISTINCT user_name) AS users, max(query_start_time) AS last_used_at
FROM ${object_access}, range(7) days(back)
GROUP BY ALL
