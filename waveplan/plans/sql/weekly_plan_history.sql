WITH runs AS (
    SELECT monday + to_hours(if(monday <= '2024-03-04', 14, 13)) AS scored_at
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 7 DAY) weeks(monday)
), seen AS (
    SELECT
        scored_at, full_name, database_name, schema_name, object_name AS model_name, object_type,
        count(DISTINCT a.query_id) AS queries,
        count(DISTINCT a.user_name) AS users,
        min(scored_at::DATE - a.query_start_time::DATE) AS idle_days,
        (20000 * count(*) FILTER (execution_status <> 'SUCCESS') + count(*)) // (2 * count(*)) > 500 AS unstable
    FROM runs
    JOIN ${all_time_entries} a ON a.loaded_at <= scored_at AND a.query_start_time >= scored_at - INTERVAL 90 DAY
    LEFT JOIN query_history q ON q.query_id = a.query_id AND q.loaded_at <= scored_at
    GROUP BY ALL
), models AS (
    SELECT seen.*, ifnull(downstream_object_count, 0) AS dependents
    FROM seen LEFT JOIN ${dependency_metrics} d
        ON full_name = upper(d.database_name || '.' || d.schema_name || '.' || d.object_name)
    WHERE queries > 0
)
SELECT
    scored_at, database_name, schema_name, model_name, object_type,
    queries AS total_queries_90d, users AS distinct_users_90d, idle_days AS days_since_last_use,
    (4 * queries + 150 * users + 200 * dependents + if(unstable, 100, 0)) / 10 AS criticality_score,
    CASE
        WHEN queries > 100 AND dependents <= 3 THEN 'Wave 1' WHEN queries > 20 THEN 'Wave 2' ELSE 'Wave 3'
    END AS migration_wave
FROM models
