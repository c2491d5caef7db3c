SELECT * EXCLUDE (dimension, dimension_value) FROM ${plan_metrics_by_dimension} WHERE dimension = 'total'
