SELECT * FROM ${migration_plan}
