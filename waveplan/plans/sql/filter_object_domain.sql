SELECT * FROM ${split_object_name} WHERE object_type IN ('Table', 'View', 'Materialized View')
