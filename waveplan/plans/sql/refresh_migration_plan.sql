SELECT * REPLACE (TIMESTAMP '2024-04-08 13:00:00' AS scored_at) FROM ${migration_plan}
