-- uses: hourly_forecast, run_batches
WITH batch AS (
    SELECT * EXCLUDE (run, as_of, table_name)
    FROM run_batches WHERE run = 'usual' AND table_name = 'forecast')
SELECT series_id, date, * EXCLUDE (series_id, date), $calendar
FROM (SELECT if(date > (SELECT min(b.date) FROM batch AS b WHERE b.series_id = stored.series_id),
                'deleted', 'kept') AS action, *
      FROM hourly_forecast AS stored ANTI JOIN batch USING (series_id, date)
      UNION ALL SELECT 'replaced', * FROM batch SEMI JOIN hourly_forecast USING (series_id, date)
      UNION ALL SELECT 'inserted', * FROM batch ANTI JOIN hourly_forecast USING (series_id, date))
