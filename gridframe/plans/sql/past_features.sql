-- uses: run_features
SELECT series_id, date, coast, system_total, lmp, location, wind_mw AS actual_wind_mw,
       solar_mw AS actual_solar_mw, $weather, $calendar
FROM run_features WHERE run = 'usual' AND side = 'past'
