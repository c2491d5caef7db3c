SELECT
    u.database_name, u.schema_name, u.object_name, object_type, total_queries_90d,
    ifnull(COLUMNS('downstream_.*_count'), 0) AS '\0', downstream_objects_list
FROM ${query_metrics} u
LEFT JOIN ${dependency_metrics} d
    ON upper(u.database_name || '.' || u.schema_name || '.' || u.object_name)
        = upper(d.database_name || '.' || d.schema_name || '.' || d.object_name)
