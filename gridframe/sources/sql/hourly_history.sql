-- uses: history_rows
SELECT * EXCLUDE (row_id) REPLACE (date_trunc('hour', date) AS date)
FROM history_rows
WHERE row_id IN (SELECT min(row_id) FROM history_rows WHERE date IS NOT NULL
                 GROUP BY series_id, date_trunc('hour', date))
