WITH waves AS MATERIALIZED (
    SELECT scored_at::DATE AS monday, database_name, schema_name, model_name, object_type, min(migration_wave) AS wave
    FROM ${weekly_plan_history} GROUP BY ALL
)
SELECT
    monday + to_hours(if(monday <= '2024-03-04', 14, 13)) AS scored_at,
    database_name, schema_name, model_name, object_type, earlier.wave AS old_wave, later.wave AS new_wave
FROM (SELECT * REPLACE (monday + 7 AS monday) FROM waves) earlier
FULL JOIN waves later USING (monday, database_name, schema_name, model_name, object_type)
WHERE monday BETWEEN '2024-01-08' AND '2024-04-01' AND old_wave IS DISTINCT FROM new_wave
