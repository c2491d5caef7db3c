SELECT query_id, total_elapsed_time, bytes_scanned, rows_produced, execution_status FROM query_history
