SELECT database_name, schema_name, object_name, object_type, last_used_at FROM ${query_metrics}
