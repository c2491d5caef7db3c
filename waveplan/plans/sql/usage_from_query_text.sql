SELECT DISTINCT
    query_id, query_start_time, user_name,
    [
        {'objectDomain': 'Table', 'objectName': name}
        FOR name IN list_sort(list_distinct([upper(found) FOR found IN regexp_extract_all(
            ' ' || ifnull(query_text, ''),
            '[^\pL0-9_$](?i:FROM|JOIN)[ \t\r\n]+((?:[\pL0-9_$]+\.){2}[\pL0-9_$]+)',
            1
        )]))
    ] AS base_objects_accessed
FROM query_history
