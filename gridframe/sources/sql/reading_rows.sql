SELECT row_id, series_id, timezone('UTC', interval_start_utc) AS time,
       timezone('UTC', publish_time) AS published,
       if(actual_wind_mw $is_nan, NULL, actual_wind_mw) AS wind,
       if(actual_solar_mw $is_nan, NULL, actual_solar_mw) AS solar
FROM wind_solar_readings
