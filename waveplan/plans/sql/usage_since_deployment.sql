WITH landed_accesses AS (SELECT * FROM access_history WHERE loaded_at <= '2024-03-04 14:00:00'),
landed_queries AS (SELECT * FROM query_history WHERE loaded_at <= '2024-03-04 14:00:00'),
later_accesses AS (SELECT * FROM access_history WHERE loaded_at > '2024-03-04 14:00:00' OR loaded_at IS NULL),
planned AS (
    WITH run AS (
        SELECT * REPLACE (TIMESTAMP '2024-03-04 14:00:00' AS run_time, 180 AS lookback_days) FROM ${default_run}
    ),
    access_history AS (FROM landed_accesses),
    query_history AS (FROM landed_queries)
    SELECT * FROM ${planned_objects}
),
used AS (
    WITH access_history AS (FROM later_accesses)
    SELECT
        full_name, count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users,
        max(query_start_time) AS last_used_at
    FROM ${kept_entries}
    GROUP BY full_name
)
SELECT
    full_name, migration_wave, ifnull(queries, 0) AS new_queries, ifnull(users, 0) AS new_users, last_used_at,
    CASE
        WHEN migration_wave IS NULL THEN 'unplanned'
        WHEN migration_wave = 'DEPRECATE' AND last_used_at IS NOT NULL THEN 'revived'
        WHEN migration_wave <> 'DEPRECATE' AND last_used_at IS NULL THEN 'quiet'
        ELSE 'as_planned'
    END AS finding
FROM planned FULL JOIN used USING (full_name)
