-- uses: load_rows, price_rows, reading_rows, renewable_forecast_rows
SELECT feed, coalesce(strftime(time, '%Y-%m-%d'), 'unknown') AS utc_day, count(*) AS n_rows,
       count(DISTINCT row_id) AS n_ids, count(DISTINCT series_id) AS n_series,
       coalesce(sum(value), 0) AS check_sum
FROM (SELECT 'load_forecasts' AS feed, row_id, series_id, time, coast AS value FROM load_rows
      UNION ALL SELECT 'hub_prices', row_id, series_id, time, spp FROM price_rows
      UNION ALL SELECT 'wind_solar_readings', row_id, series_id, time, wind FROM reading_rows
      UNION ALL SELECT 'wind_solar_forecasts', row_id, series_id, time, wind
                FROM renewable_forecast_rows
      UNION ALL SELECT 'weather_responses', response_id, series_id, timezone('UTC', fetched_at),
                       strlen(body) FROM weather_responses)
GROUP BY ALL
