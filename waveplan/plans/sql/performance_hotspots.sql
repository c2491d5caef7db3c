SELECT
    database_name, schema_name, model_name, total_queries_90d,
    avg_execution_time_ms, p95_execution_time_ms, avg_bytes_scanned
FROM ${model_usage_metrics} WHERE avg_execution_time_ms > 1000 AND total_queries_90d > 50
