SELECT database_name, schema_name, object_name, object_type, threshold, loads[threshold + 1] AS crossed_at
FROM (
    SELECT * EXCLUDE (query_id, first_load), list(first_load ORDER BY first_load) AS loads
    FROM (
        SELECT database_name, schema_name, object_name, object_type, query_id, min(loaded_at) AS first_load
        FROM ${kept_entries}
        WHERE query_id IS NOT NULL AND loaded_at IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), (VALUES (20::BIGINT), (100)) limits(threshold)
WHERE len(loads) > threshold
