SELECT DISTINCT database_name, schema_name, object_name, object_type, user_name FROM ${object_access}
