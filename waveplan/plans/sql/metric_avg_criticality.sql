WITH sliced AS (SELECT *, struct_pack(impact_level) AS slice FROM ${migration_plan})
SELECT slice.*, avg_criticality FROM ${named_metrics}
