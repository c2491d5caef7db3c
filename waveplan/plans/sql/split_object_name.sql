SELECT
    object_type, pieces[1] AS database_name, pieces[2] AS schema_name, pieces[3] AS object_name,
    user_name, query_id, query_start_time
FROM (SELECT *, string_split(logged_name || '..', '.') AS pieces FROM ${flatten_accessed_objects})
