SELECT
    count(*) AS total_models,
    count(*) FILTER (migration_wave = 'Wave 1') AS wave_1,
    count(*) FILTER (migration_wave = 'Wave 2') AS wave_2,
    count(*) FILTER (migration_wave = 'Wave 3') AS wave_3,
    count(*) FILTER (migration_wave = 'DEPRECATE') AS deprecate
FROM ${migration_plan}
