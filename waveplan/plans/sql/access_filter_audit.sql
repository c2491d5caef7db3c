SELECT outcome, count(*) AS entries, count(DISTINCT query_id) AS queries FROM ${log_entries} GROUP BY outcome
