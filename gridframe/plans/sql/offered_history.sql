-- uses: run_batches
SELECT series_id, date, coast, system_total, lmp, location, wind_mw AS actual_wind_mw,
       solar_mw AS actual_solar_mw, $weather
FROM run_batches WHERE run = 'usual' AND table_name = 'history'
