-- uses: forecast_rows
SELECT * EXCLUDE (row_id) REPLACE (date_trunc('hour', date) AS date)
FROM forecast_rows
WHERE row_id IN (SELECT max(row_id) FROM forecast_rows WHERE date IS NOT NULL
                 GROUP BY series_id, date_trunc('hour', date))
