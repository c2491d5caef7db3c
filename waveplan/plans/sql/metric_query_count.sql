WITH sliced AS (SELECT *, struct_pack(database_name) AS slice FROM ${migration_plan})
SELECT slice.*, query_count FROM ${named_metrics}
