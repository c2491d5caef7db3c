SELECT * FROM ${model_usage_metrics} WHERE days_since_last_use > 60 AND downstream_object_count > 0
