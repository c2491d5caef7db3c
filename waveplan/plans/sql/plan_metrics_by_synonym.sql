WITH sliced AS (
    SELECT *, struct_pack(impact_level, risk_level) AS slice
    FROM ${migration_plan} WHERE migration_wave IN ('Wave 1', 'Wave 2')
)
SELECT slice.*, model_count, query_count, avg_execution_ms, avg_days_since_use FROM ${named_metrics}
