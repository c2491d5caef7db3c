SELECT * FROM ${model_usage_metrics}
WHERE database_name IN ('PROD_DB', 'ANALYTICS_DB') AND schema_name NOT IN ('STAGING', 'TEMP', 'RAW')
