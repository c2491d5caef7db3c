SELECT asked.*, reply_id, label, reply_id IS NULL AS needs_call
FROM (
    SELECT
        database_name, schema_name, model_name, object_type,
        unnest(['impact', 'risk']) AS label_kind, unnest([impact_prompt, risk_prompt]) AS prompt
    FROM ${classifier_prompts}
) asked
LEFT JOIN (
    SELECT * FROM ${valid_replies}
    QUALIFY row_number() OVER (PARTITION BY label_kind, prompt ORDER BY requested_at DESC NULLS LAST, reply_id DESC) = 1
) USING (label_kind, prompt)
