SELECT
    line_id,
    reject_reason,
    if(reject_reason IS NULL, record ->> 'query_id', NULL) AS query_id,
    if(reject_reason IS NULL, started, NULL) AS query_start_time,
    if(reject_reason IS NULL, record ->> 'user_name', NULL) AS user_name,
    if(reject_reason IS NULL, from_json(objects, '[{"objectDomain": "VARCHAR", "objectName": "VARCHAR"}]'), NULL)
        AS base_objects_accessed
FROM (
    SELECT
        line_id,
        try_cast(payload AS JSON) AS record,
        record -> 'base_objects_accessed' AS objects,
        record ->> 'query_start_time' AS written_time,
        make_timestamp(epoch_us(try_cast(written_time AS TIMESTAMPTZ))) AS started,
        CASE
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(record, 'query_id') IS DISTINCT FROM 'VARCHAR' OR (record ->> 'query_id') = ''
                THEN 'no_query_id'
            WHEN started IS NULL OR NOT regexp_full_match(written_time, '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
                THEN 'bad_time'
            WHEN json_type(objects) NOT IN ('ARRAY', 'NULL')
                OR NOT list_has_all(['OBJECT', 'NULL'], json_type(objects, '$[*]')) THEN 'bad_objects'
        END AS reject_reason
    FROM access_export
)
