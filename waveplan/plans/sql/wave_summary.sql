SELECT migration_wave, count(*) AS models, sum(total_queries_90d)::BIGINT AS total_queries
FROM ${migration_plan} GROUP BY migration_wave
