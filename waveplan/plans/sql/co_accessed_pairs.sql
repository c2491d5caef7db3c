WITH reads AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY full_name) AS queries
    FROM (SELECT DISTINCT query_id, full_name FROM ${kept_entries} WHERE query_id IS NOT NULL)
)
SELECT
    a.full_name AS object_a, b.full_name AS object_b,
    count(*) AS shared_queries, count(*) / (a.queries + b.queries - count(*)) AS overlap
FROM reads a JOIN reads b ON a.query_id = b.query_id AND a.full_name < b.full_name
GROUP BY a.full_name, b.full_name, a.queries, b.queries
HAVING shared_queries >= 5
