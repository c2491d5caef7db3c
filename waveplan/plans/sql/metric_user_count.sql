WITH sliced AS (SELECT *, struct_pack(migration_wave) AS slice FROM ${migration_plan})
SELECT slice.*, user_count FROM ${named_metrics}
