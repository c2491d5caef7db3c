WITH run AS (SELECT * REPLACE (true AS all_accounts) FROM ${default_run})
SELECT * FROM ${model_usage_metrics}
