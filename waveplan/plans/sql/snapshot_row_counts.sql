SELECT
    unnest(['model_usage_metrics', 'migration_plan']) AS table_name,
    unnest([metrics_rows, total_models]) AS row_count
FROM ${validate_deployment}
