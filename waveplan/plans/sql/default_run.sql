SELECT TIMESTAMP '2024-04-01 12:00:00' AS run_time, 90 AS lookback_days, false AS all_accounts
