SELECT
    database_name, schema_name, object_name, object_type, query_id,
    total_elapsed_time, bytes_scanned, rows_produced, execution_status <> 'SUCCESS' AS failed, count(*) AS weight
FROM ${paired_rows}
GROUP BY ALL
