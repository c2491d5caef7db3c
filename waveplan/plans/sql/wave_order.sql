SELECT * FROM (VALUES ('Wave 1', 1), ('Wave 2', 2), ('Wave 3', 3), ('DEPRECATE', 4)) waves(migration_wave, place)
