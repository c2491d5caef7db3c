SELECT * FROM object_dependencies WHERE referenced_object_name IS NOT NULL
