SELECT
    full_name, plan_rows, migration_wave, criticality_score,
    count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users
FROM ${planned_objects} JOIN ${kept_entries} USING (full_name)
GROUP BY ALL
