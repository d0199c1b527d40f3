-- uses: run_load, run_prices, run_renewables, run_weather
SELECT run, side, run_load.time AS load_time, place, series_id, date, coast, system_total, lmp,
       location, wind_mw, solar_mw, $weather
FROM run_load
JOIN run_prices USING (run, side, series_id, date)
JOIN run_renewables USING (run, side, series_id, date)
JOIN run_weather USING (run, side, series_id, date)
