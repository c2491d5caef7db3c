SELECT * FROM ${split_object_name} WHERE database_name IN ('PROD_DB', 'ANALYTICS_DB')
