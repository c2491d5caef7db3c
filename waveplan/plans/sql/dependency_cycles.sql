WITH chains AS MATERIALIZED ${dependency_chains}
SELECT there.source AS full_name, min(there.dependent) AS cycle_id, count(*) AS cycle_size
FROM chains there JOIN chains back ON back.source = there.dependent AND back.dependent = there.source
GROUP BY there.source
