SELECT database_name, schema_name, object_name, object_type, avg_rows_returned FROM ${query_metrics}
