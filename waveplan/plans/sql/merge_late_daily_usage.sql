SELECT
    query_start_time::DATE AS usage_date, database_name, schema_name, object_name, object_type,
    count(*) AS accesses, count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users,
    max(query_start_time) AS last_used_at
FROM ${object_access}
GROUP BY ALL
