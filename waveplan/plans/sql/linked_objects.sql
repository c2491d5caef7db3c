SELECT DISTINCT unnest([source, dependent]) AS full_name FROM ${dependency_links}
