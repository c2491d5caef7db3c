SELECT * FROM ${plan_answers}
UNION ALL
SELECT * FROM (WITH run AS (SELECT * REPLACE (180 AS lookback_days) FROM ${default_run}) SELECT * FROM ${plan_answers})
