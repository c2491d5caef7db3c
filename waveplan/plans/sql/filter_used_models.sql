SELECT * FROM ${query_metrics} WHERE total_queries_90d > 0
