SELECT
    database_name, schema_name, model_name, object_type, total_queries_90d, distinct_users_90d, users_list,
    downstream_object_count, downstream_objects_list, avg_execution_time_ms, p95_execution_time_ms,
    avg_bytes_scanned, error_rate, days_since_last_use, criticality_score,
    CASE
        WHEN queries > 100 OR users > 50 OR dependents > 5 THEN 'HIGH'
        WHEN queries > 20 OR users > 5 OR dependents > 3 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS impact_level,
    CASE
        WHEN dependents > 3 OR error_rate > 0.05 THEN 'HIGH'
        WHEN dependents > 0 OR avg_execution_time_ms > 1000 OR idle_days > 60 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS risk_level,
    CASE
        WHEN idle_days > 90 THEN 'DEPRECATE'
        WHEN queries > 100 AND dependents <= 3 THEN 'Wave 1'
        WHEN queries > 20 THEN 'Wave 2'
        ELSE 'Wave 3'
    END AS migration_wave
FROM (
    SELECT
        *, total_queries_90d AS queries, distinct_users_90d AS users,
        downstream_object_count AS dependents, days_since_last_use AS idle_days
    FROM ${model_usage_metrics}
)
