WITH access_history AS (SELECT *, NULL::TIMESTAMP AS loaded_at FROM ${load_access_export})
SELECT DISTINCT * FROM ${object_access}
