-- uses: latest_load_vintage, merged_price_curve, hourly_renewable_means, newest_weather_hours
WITH loads AS (
    SELECT *, date_trunc('hour', interval_start_utc) AS date
    FROM latest_load_vintage WHERE coast IS NOT NULL AND system_total IS NOT NULL
    QUALIFY interval_start_utc = min(interval_start_utc) OVER (PARTITION BY series_id, date))
SELECT series_id, date, coast, system_total, lmp, location, actual_wind_mw, actual_solar_mw,
       $weather, $calendar
FROM loads
JOIN merged_price_curve USING (series_id, date)
JOIN hourly_renewable_means USING (series_id, date)
JOIN newest_weather_hours USING (series_id, date)
JOIN grid_series USING (series_id)
WHERE location = hub AND n_wind > 0 AND n_solar > 0
