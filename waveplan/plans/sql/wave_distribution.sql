SELECT migration_wave, models FROM ${wave_summary}
