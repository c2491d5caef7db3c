SELECT database_name, schema_name, object_name, object_type, error_rate FROM ${query_metrics}
