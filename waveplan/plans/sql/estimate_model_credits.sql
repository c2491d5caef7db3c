-- A rationale prompt is represented by the values that it shows. A model's row in the scoring is found
-- from its labelling prompts through its name, type and number of dependents.
WITH scoring AS (SELECT * FROM ${migration_scoring} JOIN ${wave_order} USING (migration_wave)),
needed AS (
    SELECT label_kind AS call_kind, min(place) AS place
    FROM ${cached_labels} JOIN scoring USING (database_name, schema_name, model_name, object_type)
    WHERE needs_call
        AND regexp_extract(prompt, '(?s).* \| Downstream [a-z]+: (\d+)', 1)::BIGINT = downstream_object_count
    GROUP BY label_kind, prompt
    UNION ALL
    SELECT 'rationale', place
    FROM (
        SELECT DISTINCT
            database_name, schema_name, model_name, total_queries_90d, distinct_users_90d, downstream_object_count,
            ifnull(avg_execution_time_ms, 0), days_since_last_use, impact_level, risk_level, place
        FROM scoring
    )
),
prices(call_kind, lowest, highest) AS (
    VALUES ('impact', 0.001, 0.001), ('risk', 0.001, 0.001), ('rationale', 0.01, 0.05)
)
SELECT
    migration_wave, call_kind, models, ifnull(prompts, 0) AS calls,
    calls * lowest::DOUBLE AS min_credits, calls * highest::DOUBLE AS max_credits
FROM (SELECT migration_wave, place, count(*) AS models FROM scoring GROUP BY ALL)
CROSS JOIN prices
LEFT JOIN (SELECT call_kind, place, count(*) AS prompts FROM needed GROUP BY ALL) USING (call_kind, place)
