WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT unnest([source, dependent]) AS near, unnest([dependent, source]) AS far FROM ${dependency_links}
), heard(full_name, name) AS (
    SELECT near, near FROM neighbours
    UNION
    SELECT far, name FROM heard JOIN neighbours ON near = full_name WHERE name < far
)
SELECT full_name, min(name) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM heard
GROUP BY full_name
