SELECT * FROM ${risk_labelled_high} WHERE downstream_object_count > 3
