SELECT database_name, schema_name, model_name, distinct_users_90d, users_list, total_queries_90d
FROM ${model_usage_metrics} WHERE distinct_users_90d > 1
