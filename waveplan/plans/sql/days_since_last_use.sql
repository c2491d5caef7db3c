SELECT *, DATE '2024-04-01' - last_used_at::DATE AS days_since_last_use FROM ${last_used}
