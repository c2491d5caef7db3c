SELECT
    database_name, schema_name, object_name, downstream_object_count, downstream_objects_list,
    (20 * downstream_object_count)::DOUBLE AS criticality_score
FROM ${dependency_metrics}
