SELECT database_name, schema_name, object_name, object_type, total_queries_90d FROM ${query_metrics}
