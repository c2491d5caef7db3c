SELECT * FROM (
    WITH run AS (SELECT * REPLACE (NULL::INTEGER AS lookback_days) FROM ${default_run})
    SELECT * FROM ${kept_entries}
)
