SELECT database_name, schema_name, object_name, object_type, avg_execution_time_ms FROM ${query_metrics}
