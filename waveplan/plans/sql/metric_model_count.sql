WITH sliced AS (SELECT *, struct_pack(object_type, migration_wave) AS slice FROM ${migration_plan})
SELECT slice.*, model_count FROM ${named_metrics}
