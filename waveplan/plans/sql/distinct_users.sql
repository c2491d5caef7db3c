SELECT database_name, schema_name, object_name, object_type, distinct_users_90d FROM ${query_metrics}
