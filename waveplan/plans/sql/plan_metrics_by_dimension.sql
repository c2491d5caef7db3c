WITH sliced AS (
    SELECT *, unnest([
        ['total', 'all'], ['database_name', database_name], ['schema_name', schema_name],
        ['model_name', model_name], ['object_type', object_type], ['impact_level', impact_level],
        ['risk_level', risk_level], ['migration_wave', migration_wave], ['users_list', users_list]
    ]) AS slice
    FROM ${migration_plan}
    UNION ALL BY NAME SELECT ['total', 'all'] AS slice
)
SELECT slice[1] AS dimension, slice[2] AS dimension_value, * EXCLUDE (slice) FROM ${named_metrics}
