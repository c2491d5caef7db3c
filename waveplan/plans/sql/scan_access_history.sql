SELECT query_id, query_start_time, user_name, base_objects_accessed FROM access_history
