-- uses: hourly_history
FROM (SELECT series_id, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date
      FROM hourly_history GROUP BY series_id)
LEFT JOIN hourly_history USING (series_id, date)
