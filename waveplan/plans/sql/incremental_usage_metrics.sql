SELECT * FROM ${model_usage_metrics}
