SELECT count(*) AS model_count FROM ${risk_labelled_high}
