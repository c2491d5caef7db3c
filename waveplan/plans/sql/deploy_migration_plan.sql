SELECT * FROM ${plan_summary}
