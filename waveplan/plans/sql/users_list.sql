SELECT database_name, schema_name, object_name, object_type, users_list FROM ${query_metrics}
