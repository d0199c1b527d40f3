-- uses: history_rows, hourly_history
SELECT *, date::DATE AS utc_day
FROM hourly_history
JOIN (SELECT series_id, date_trunc('hour', date) AS date, count(*) AS n_copies
      FROM history_rows GROUP BY ALL) USING (series_id, date)
