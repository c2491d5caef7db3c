-- Every entry of the access log with the first rule that leaves it out.
SELECT
    entry.objectDomain AS object_type,
    entry.objectName AS logged_name,
    string_split(logged_name, '.')[1] AS database_name,
    string_split(logged_name, '.')[2] AS schema_name,
    string_split(logged_name, '.')[3] AS object_name,
    upper(database_name || '.' || schema_name || '.' || object_name) AS full_name,
    user_name,
    query_id,
    query_start_time,
    loaded_at,
    -- The warehouse's own two accounts, and the forms of service account names.
    regexp_full_match(user_name, '(?s)SYSTEM|SNOWFLAKE|SYS.+|.+SERVICE') AS by_machine,
    CASE
        WHEN query_start_time IS NULL THEN 'no_time'
        WHEN query_start_time < run_time - to_days(lookback_days) THEN 'before_window'
        WHEN NOT all_accounts AND user_name IS NULL THEN 'no_user'
        WHEN NOT all_accounts AND by_machine THEN 'excluded_user'
        WHEN listed = 0 THEN 'no_objects'
        WHEN coalesce(object_type, '') NOT IN ('Table', 'View', 'Materialized View') THEN 'other_domain'
        WHEN coalesce(object_name, '') = '' THEN 'bad_name'
        ELSE 'kept'
    END AS outcome
FROM run, (
    SELECT
        *,
        coalesce(len(base_objects_accessed), 0) AS listed,
        unnest(if(listed = 0, [NULL], base_objects_accessed)) AS entry
    FROM access_history
)
