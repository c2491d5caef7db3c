SELECT
    database_name, schema_name, object_name, object_type,
    count(*) AS matched_queries,
    fsum(ifnull(total_elapsed_time, 0) / objects) AS elapsed_ms,
    fsum(ifnull(bytes_scanned, 0) / objects) AS scanned_bytes
FROM (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS objects
    FROM (SELECT DISTINCT * EXCLUDE (user_name, query_start_time) FROM ${object_access})
    JOIN (SELECT DISTINCT query_id, total_elapsed_time, bytes_scanned FROM query_history) USING (query_id)
)
GROUP BY ALL
