SELECT
    database_name, schema_name, model_name, object_type,
    distinct_users_90d, users_list[:8000] AS users_list,
    downstream_object_count, downstream_objects_list[:8000] AS downstream_objects_list
FROM ${model_usage_metrics}
