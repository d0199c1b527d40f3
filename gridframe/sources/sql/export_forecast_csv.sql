-- uses: hourly_forecast
SELECT series_id, date,
       strftime(date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S-05:00') AS date_text,
       * EXCLUDE (series_id, date) REPLACE (nullif(location, '') AS location), $calendar
FROM hourly_forecast
