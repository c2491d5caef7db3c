WITH a AS (SELECT query_id, min(query_start_time) AS started, count(*) AS in_access FROM access_history GROUP BY ALL),
q AS (SELECT query_id, min(query_start_time) AS started, count(*) AS in_query FROM query_history GROUP BY ALL)
SELECT
    least(a.started, q.started)::DATE AS usage_date,
    count(*) AS queries,
    count(*) FILTER (in_access > 0 AND in_query > 0) AS matched,
    count(*) FILTER (in_query IS NULL) AS access_only,
    count(*) FILTER (in_access IS NULL) AS query_only,
    count(*) FILTER (in_access > 1) AS repeated_in_access,
    count(*) FILTER (in_query > 1) AS repeated_in_query
FROM a FULL JOIN q USING (query_id)
WHERE query_id IS NOT NULL
GROUP BY usage_date
