WITH access_history AS (SELECT *, NULL::TIMESTAMP AS loaded_at FROM ${usage_from_query_text})
SELECT * FROM ${migration_plan}
