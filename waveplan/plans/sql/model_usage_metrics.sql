SELECT
    u.database_name, u.schema_name, u.object_name AS model_name, object_type,
    total_queries_90d, distinct_users_90d, users_list, last_used_at,
    run_time::DATE - last_used_at::DATE AS days_since_last_use,
    avg_execution_time_ms, p95_execution_time_ms, avg_bytes_scanned, avg_rows_returned, error_rate,
    ifnull(COLUMNS('downstream_.*_count'), 0) AS '\0',
    downstream_objects_list,
    (
        4 * total_queries_90d + 150 * distinct_users_90d + 200 * ifnull(d.downstream_object_count, 0)
        + if(error_rate > 0.05, 100, 0)
    ) / 10 AS criticality_score
FROM run, ${query_metrics} u
LEFT JOIN ${dependency_metrics} d
    ON upper(u.database_name || '.' || u.schema_name || '.' || u.object_name)
        = upper(d.database_name || '.' || d.schema_name || '.' || d.object_name)
WHERE total_queries_90d > 0
