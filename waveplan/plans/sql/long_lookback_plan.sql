WITH run AS (SELECT * REPLACE (180 AS lookback_days) FROM ${default_run})
SELECT * FROM ${migration_plan}
