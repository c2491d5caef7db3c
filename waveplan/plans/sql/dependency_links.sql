SELECT DISTINCT
    upper(referenced_database || '.' || referenced_schema || '.' || referenced_object_name) AS source,
    upper(referencing_database || '.' || referencing_schema || '.' || referencing_object_name) AS dependent
FROM object_dependencies
WHERE source <> dependent
