WITH reads AS MATERIALIZED (
    SELECT * FROM ${kept_entries} JOIN ${planned_objects} USING (full_name) WHERE query_id IS NOT NULL
), spans AS (
    SELECT min(place) AS earliest, max(place) AS latest FROM reads GROUP BY query_id
), waves AS (
    SELECT migration_wave, place, count(DISTINCT user_name) AS users, count(DISTINCT query_id) AS queries
    FROM reads GROUP BY ALL
)
SELECT
    migration_wave, users, queries,
    count(*) FILTER (latest = place) AS completed_queries,
    count(*) FILTER (earliest <= place AND place < latest) AS split_queries,
    count(*) FILTER (latest <= place) / count(*) AS cumulative_share
FROM waves, spans
GROUP BY ALL
