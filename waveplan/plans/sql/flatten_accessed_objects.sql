SELECT entry.objectDomain AS object_type, entry.objectName AS logged_name, user_name, query_id, query_start_time
FROM (SELECT *, unnest(base_objects_accessed) AS entry FROM access_history)
