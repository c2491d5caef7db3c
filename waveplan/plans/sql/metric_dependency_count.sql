WITH sliced AS (SELECT *, struct_pack(schema_name) AS slice FROM ${migration_plan})
SELECT slice.*, dependency_count FROM ${named_metrics}
