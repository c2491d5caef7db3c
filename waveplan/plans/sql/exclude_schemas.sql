SELECT * FROM ${split_object_name} WHERE schema_name NOT IN ('STAGING', 'TEMP', 'RAW')
