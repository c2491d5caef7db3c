SELECT query_start_time::DATE AS query_date, * FROM ${object_access} WHERE query_start_time >= '2024-01-09'
