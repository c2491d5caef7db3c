SELECT database_name, schema_name, model_name, object_type, criticality_score FROM ${model_usage_metrics}
