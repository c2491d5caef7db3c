-- The two user names under which the warehouse logs its own work.
SELECT * FROM ${split_object_name} WHERE user_name NOT IN ('SYSTEM', 'SNOWFLAKE')
