SELECT
    unnest([
        '=== DEPLOYMENT SUMMARY ===', 'Database', 'Schema', 'Objects Created', 'Total Models Analyzed',
        'Wave 1 Models', 'Wave 2 Models', 'Wave 3 Models', 'Deprecation Candidates'
    ]) AS summary,
    unnest(
        [NULL, 'MIGRATION_PLANNING', 'ANALYTICS', '4 (1 view, 2 tables, 1 semantic view)']
        || [total_models, wave_1, wave_2, wave_3, deprecate]::VARCHAR[]
    ) AS value
FROM ${wave_counts}
