SELECT database_name, schema_name, object_name, downstream_objects_list FROM ${dependency_metrics}
