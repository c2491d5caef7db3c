WITH sliced AS (SELECT *, struct_pack(object_type) AS slice FROM ${migration_plan})
SELECT slice.*, avg_execution_ms FROM ${named_metrics}
