SELECT * FROM ${model_usage_metrics} WHERE total_queries_90d > 100 AND downstream_object_count > 3
