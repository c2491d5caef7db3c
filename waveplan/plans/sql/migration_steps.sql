WITH RECURSIVE units AS MATERIALIZED (
    SELECT full_name, ifnull(cycle_id, full_name) AS unit_id
    FROM ${linked_objects} LEFT JOIN ${dependency_cycles} USING (full_name)
), unit_links AS MATERIALIZED (
    SELECT s.unit_id AS earlier, d.unit_id AS later
    FROM ${dependency_links} JOIN units s ON s.full_name = source JOIN units d ON d.full_name = dependent
    WHERE earlier <> later
), walks(unit_id, steps) AS (
    SELECT unit_id, 0::BIGINT FROM units
    UNION
    SELECT later, steps + 1 FROM walks JOIN unit_links ON earlier = unit_id
)
SELECT full_name, unit_id, max(steps) AS build_step FROM units JOIN walks USING (unit_id) GROUP BY ALL
