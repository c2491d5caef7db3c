SELECT
    referenced_database AS database_name,
    referenced_schema AS schema_name,
    referenced_object_name AS object_name,
    len(list_distinct(list(referencing_object_name))) AS downstream_object_count,
    len(list_distinct(list(referencing_database || '.' || referencing_schema || '.' || referencing_object_name)))
        AS qualified_downstream_count
FROM object_dependencies
WHERE object_name IS NOT NULL
GROUP BY ALL
