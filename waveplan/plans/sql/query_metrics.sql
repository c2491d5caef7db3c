-- Means are rounded in whole numbers, because rounding a double misses exact halves.
SELECT
    database_name, schema_name, object_name, object_type,
    len(list_distinct(ids)) AS total_queries_90d,
    len(people) AS distinct_users_90d,
    coalesce(array_to_string(people, ', '), '') AS users_list,
    last_used_at,
    ((200 * list_sum(times) + sign(list_sum(times)) * list_count(times)) // (2 * list_count(times)))::DOUBLE / 100
        AS avg_execution_time_ms,
    round(list_aggregate(times, 'quantile_cont', 0.95), 2) AS p95_execution_time_ms,
    ((2 * list_sum(sizes) + sign(list_sum(sizes)) * list_count(sizes)) // (2 * list_count(sizes)))::BIGINT
        AS avg_bytes_scanned,
    ((2 * list_sum(yields) + sign(list_sum(yields)) * list_count(yields)) // (2 * list_count(yields)))::BIGINT
        AS avg_rows_returned,
    ((20000 * failures + len(ids)) // (2 * len(ids)))::DOUBLE / 10000 AS error_rate
FROM (
    SELECT
        database_name, schema_name, object_name, object_type,
        list(query_id) AS ids,
        list_sort(list_distinct(list(user_name))) AS people,
        max(query_start_time) AS last_used_at,
        list(total_elapsed_time) AS times,
        list(bytes_scanned) AS sizes,
        list(rows_produced) AS yields,
        count(*) FILTER (execution_status <> 'SUCCESS') AS failures
    FROM ${paired_rows}
    GROUP BY ALL
)
