-- uses: run_features
SELECT series_id, date, coast, system_total, lmp, location, wind_mw AS wind_forecast_mw,
       solar_mw AS solar_forecast_mw, $weather, $calendar
FROM run_features WHERE run = 'usual' AND side = 'forecast'
