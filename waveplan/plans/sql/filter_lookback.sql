SELECT * FROM ${split_object_name} WHERE query_start_time >= '2024-01-02 12:00:00'
