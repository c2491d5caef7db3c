SELECT query_id, query_start_time, user_name, base_objects_accessed, 'log' AS origin, NULL::BIGINT AS line_id
FROM access_history
UNION ALL
SELECT query_id, query_start_time, user_name, base_objects_accessed, 'export', line_id
FROM ${load_access_export} ANTI JOIN access_history USING (query_id)
WHERE reject_reason IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY query_id)
