SELECT
    object_type, database_name, schema_name, object_name, a.user_name, a.query_id, a.query_start_time,
    q.query_id IS NOT NULL AS matched, total_elapsed_time, bytes_scanned, rows_produced, execution_status
FROM ${kept_entries} a
LEFT JOIN (SELECT DISTINCT * FROM query_history) q
    ON q.query_id = a.query_id AND abs(epoch_us(q.loaded_at) - epoch_us(a.loaded_at)) <= 10800e6
