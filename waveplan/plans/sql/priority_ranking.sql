SELECT model_name, database_name, migration_wave, criticality_score, migration_rationale FROM ${migration_plan}
