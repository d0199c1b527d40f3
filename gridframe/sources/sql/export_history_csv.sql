-- uses: hourly_history
SELECT series_id, date,
       strftime(date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S-05:00') AS date_text,
       row_number() OVER (PARTITION BY series_id ORDER BY date) AS position,
       * EXCLUDE (series_id, date) REPLACE (nullif(location, '') AS location), $calendar
FROM hourly_history
