SELECT row_id, series_id, date, coast, system_total, lmp, location, wind_forecast_mw,
       solar_forecast_mw,
       $weather
FROM (SELECT row_id, series_id, timezone('UTC', date) AS date, location,
             if(COLUMNS(* EXCLUDE (row_id, series_id, date, location)) $is_nan, NULL,
                COLUMNS(* EXCLUDE (row_id, series_id, date, location)))
      FROM stored_forecast)
