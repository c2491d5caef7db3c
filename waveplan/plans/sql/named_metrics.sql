-- The eight metrics over a table "sliced" of plan rows, per value of its column "slice".
SELECT
    slice,
    sum(total_queries_90d)::BIGINT AS query_count,
    sum(distinct_users_90d)::BIGINT AS user_count,
    count(model_name) AS model_count,
    sum(downstream_object_count)::BIGINT AS dependency_count,
    avg(downstream_object_count) AS avg_dependencies,
    favg(avg_execution_time_ms) AS avg_execution_ms,
    favg(criticality_score) AS avg_criticality,
    avg(days_since_last_use) AS avg_days_since_use
FROM sliced
GROUP BY slice
