SELECT row_id, series_id, timezone('UTC', interval_start_utc) AS time,
       timezone('UTC', publish_time) AS published,
       if(coast $is_nan, NULL, coast) AS coast,
       if(system_total $is_nan, NULL, system_total) AS system_total
FROM load_forecasts
