SELECT
    database_name, schema_name, object_name,
    len(dependents) AS downstream_object_count,
    len(views) AS downstream_view_count,
    len(tables) AS downstream_table_count,
    coalesce(array_to_string(dependents, ', '), '') AS downstream_objects_list
FROM (
    SELECT
        referenced_database AS database_name,
        referenced_schema AS schema_name,
        referenced_object_name AS object_name,
        list_sort(list_distinct(list(referencing_object_name))) AS dependents,
        list_distinct(list(if(referencing_object_domain = 'VIEW', referencing_object_name, NULL))) AS views,
        list_distinct(list(if(referencing_object_domain = 'TABLE', referencing_object_name, NULL))) AS tables
    FROM object_dependencies
    GROUP BY ALL
)
WHERE object_name IS NOT NULL
