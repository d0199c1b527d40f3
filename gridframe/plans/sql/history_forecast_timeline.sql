-- uses: hourly_history, hourly_forecast
SELECT series_id, date, row_number() OVER (PARTITION BY series_id ORDER BY date) AS position, source,
       coast, system_total, lmp, location, actual_wind_mw, actual_solar_mw, wind_forecast_mw,
       solar_forecast_mw, $weather
FROM (SELECT *, 'history' AS source FROM hourly_history
      UNION ALL BY NAME
      SELECT *, 'forecast' AS source
      FROM hourly_forecast ANTI JOIN hourly_history USING (series_id, date))
