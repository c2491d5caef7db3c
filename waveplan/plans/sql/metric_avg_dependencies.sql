WITH sliced AS (SELECT *, struct_pack(risk_level) AS slice FROM ${migration_plan})
SELECT slice.*, avg_dependencies FROM ${named_metrics}
