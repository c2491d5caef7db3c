SELECT
    source_name, loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER (micros > allowed_seconds * 1e6) AS late_rows,
    sum(micros) / 1e6 / count(*) AS avg_lag_seconds,
    max(micros) / 1e6 AS max_lag_seconds
FROM (
    SELECT *, epoch_us(loaded_at) - epoch_us(query_start_time) AS micros
    FROM (
        SELECT 'access_history' AS source_name, 10800 AS allowed_seconds, query_start_time, loaded_at
        FROM access_history
        UNION ALL
        SELECT 'query_history', 2700, query_start_time, loaded_at FROM query_history
    )
)
WHERE micros IS NOT NULL
GROUP BY ALL
