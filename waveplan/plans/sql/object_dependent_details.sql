SELECT DISTINCT
    referenced_database AS database_name, referenced_schema AS schema_name,
    referenced_object_name AS object_name, referencing_object_name AS dependent_name
FROM object_dependencies
WHERE object_name IS NOT NULL AND dependent_name IS NOT NULL
