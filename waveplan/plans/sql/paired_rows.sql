SELECT a.*, q.total_elapsed_time, q.bytes_scanned, q.rows_produced, q.execution_status
FROM ${object_access} a LEFT JOIN query_history q USING (query_id)
