SELECT 'Wave 1' AS migration_wave, sum(total_queries_90d)::BIGINT AS query_count FROM ${migrate_first}
