-- uses: run_renewables
SELECT series_id, date, wind_mw AS actual_wind_mw, solar_mw AS actual_solar_mw
FROM run_renewables WHERE run = 'usual' AND side = 'past'
