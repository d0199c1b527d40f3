SELECT row_id, series_id, timezone('UTC', interval_start_utc) AS time,
       timezone('UTC', publish_time) AS published,
       if(wind_forecast_mw $is_nan, NULL, wind_forecast_mw) AS wind,
       if(solar_forecast_mw $is_nan, NULL, solar_forecast_mw) AS solar
FROM wind_solar_forecasts
