SELECT
    database_name, schema_name, model_name, object_type,
    printf(
        'Model: %s | Queries (90d): %d | Users: %d | Downstream deps: %d',
        model_name, total_queries_90d, distinct_users_90d, downstream_object_count
    ) AS impact_prompt,
    printf(
        'Model: %s | Downstream objects: %d | Avg exec time ms: %.2f | Error rate: %.4f | Days since last use: %d',
        model_name, downstream_object_count, ifnull(avg_execution_time_ms, 0), error_rate, days_since_last_use
    ) AS risk_prompt
FROM ${model_usage_metrics}
