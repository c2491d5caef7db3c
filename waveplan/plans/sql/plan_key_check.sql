SELECT ifnull(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count, count(*) FILTER (n > 1) AS duplicate_keys
FROM (SELECT count(*) AS n FROM ${migration_plan} GROUP BY database_name, schema_name, model_name)
