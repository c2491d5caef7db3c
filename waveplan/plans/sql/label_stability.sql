SELECT
    label_kind, old_label, label AS new_label,
    count(*) AS transitions, count(*) FILTER (prompt = old_prompt) AS same_prompt
FROM (
    SELECT *, lag(label) OVER calls AS old_label, lag(prompt) OVER calls AS old_prompt
    FROM ${valid_replies}
    WHERE requested_at IS NOT NULL AND label_kind || database_name || schema_name || model_name IS NOT NULL
    WINDOW calls AS (PARTITION BY label_kind, database_name, schema_name, model_name ORDER BY requested_at, reply_id)
)
WHERE old_label IS NOT NULL
GROUP BY ALL
