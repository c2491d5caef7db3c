SELECT
    s.*,
    format(
        '{} {}. Impact is {} (queries: {}, users: {}) and risk is {} '
            || '(dependents: {}, mean query time: {} ms, idle days: {}).',
        model_name,
        CASE migration_wave
            WHEN 'Wave 1' THEN 'goes in Wave 1 because it is heavily used and little is built on it'
            WHEN 'Wave 2' THEN 'goes in Wave 2 because its regular use or its dependents call for coordination'
            WHEN 'Wave 3' THEN 'can wait for Wave 3 because it is seldom used'
            ELSE 'is marked DEPRECATE because nobody has read it for a long time'
        END,
        impact_level, total_queries_90d, distinct_users_90d, risk_level, downstream_object_count,
        round(ifnull(avg_execution_time_ms, 0))::BIGINT, days_since_last_use
    ) AS migration_rationale,
    run_time AS scored_at
FROM run, ${migration_scoring} s
