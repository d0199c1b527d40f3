-- uses: append_history, replace_forecast
SELECT 'history' AS table_name,
       * EXCLUDE (action) RENAME (actual_wind_mw AS wind_mw, actual_solar_mw AS solar_mw)
FROM append_history
UNION ALL
SELECT 'forecast', * EXCLUDE (action) FROM replace_forecast WHERE action != 'deleted'
