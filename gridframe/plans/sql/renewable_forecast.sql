-- uses: run_renewables
SELECT series_id, date, wind_mw AS wind_forecast_mw, solar_mw AS solar_forecast_mw
FROM run_renewables WHERE run = 'usual' AND side = 'forecast'
