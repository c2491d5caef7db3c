SELECT
    profile, database_name, schema_name, model_name, object_type,
    tenths / 10 AS criticality_score,
    rank() OVER (PARTITION BY profile ORDER BY tenths DESC) AS priority_rank
FROM (
    SELECT
        *,
        per_query * total_queries_90d + per_user * distinct_users_90d
            + per_dependent * downstream_object_count + if(error_rate > 0.05, penalty, 0) AS tenths
    FROM ${model_usage_metrics}, (VALUES
        ('default', 4, 150, 200, 100),
        ('usage', 8, 300, 200, 100),
        ('blast_radius', 4, 150, 400, 100),
        ('stability', 4, 150, 200, 200)
    ) weights_in_tenths(profile, per_query, per_user, per_dependent, penalty)
)
