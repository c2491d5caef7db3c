WITH sliced AS (SELECT *, struct_pack(database_name, schema_name, migration_wave) AS slice FROM ${migration_plan})
SELECT slice.*, * EXCLUDE (slice) FROM ${named_metrics}
