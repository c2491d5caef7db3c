SELECT lookback_days::BIGINT AS lookback_days, question, CASE WHEN NOT refused THEN value END AS answer, refused
FROM (
    SELECT *, question = 'unused_models' AND lookback_days <= 90 AS refused
    FROM run, (
        SELECT
            unnest([
                'query_count', 'user_count', 'model_count', 'dependency_count', 'avg_dependencies',
                'avg_execution_ms', 'avg_criticality', 'avg_days_since_use', 'migrate_first', 'risk_labelled_high',
                'high_risk_many_dependencies', 'models_with_dependencies', 'unused_models'
            ]) AS question,
            unnest([
                query_count, user_count, model_count, dependency_count, avg_dependencies,
                avg_execution_ms, avg_criticality, avg_days_since_use, first_wave, risky, entangled, built_on, unused
            ]::DOUBLE[]) AS value
        FROM ${plan_totals}, (
            SELECT
                count(*) FILTER (migration_wave = 'Wave 1') AS first_wave,
                count(*) FILTER (risk_level = 'HIGH') AS risky,
                count(*) FILTER (risk_level = 'HIGH' AND downstream_object_count > 3) AS entangled,
                count(*) FILTER (downstream_object_count > 5) AS built_on,
                count(*) FILTER (migration_wave = 'DEPRECATE') AS unused
            FROM ${migration_plan}
        )
    )
)
