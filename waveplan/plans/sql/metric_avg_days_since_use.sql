WITH sliced AS (SELECT *, struct_pack(database_name, schema_name) AS slice FROM ${migration_plan})
SELECT slice.*, avg_days_since_use FROM ${named_metrics}
