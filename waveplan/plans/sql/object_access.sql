SELECT object_type, database_name, schema_name, object_name, user_name, query_id, query_start_time
FROM ${kept_entries}
