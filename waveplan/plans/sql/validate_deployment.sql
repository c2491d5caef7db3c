SELECT (SELECT count(*) FROM ${model_usage_metrics}) AS metrics_rows, * FROM ${wave_counts}
