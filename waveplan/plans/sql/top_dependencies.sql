SELECT
    database_name, schema_name, model_name,
    downstream_object_count, downstream_view_count, downstream_objects_list
FROM ${model_usage_metrics}
WHERE downstream_object_count > 0
ORDER BY
    downstream_object_count DESC, database_name, schema_name, model_name, object_type,
    downstream_objects_list, downstream_view_count
LIMIT 20
