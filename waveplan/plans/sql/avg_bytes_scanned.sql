SELECT database_name, schema_name, object_name, object_type, avg_bytes_scanned FROM ${query_metrics}
