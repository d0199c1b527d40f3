-- uses: hourly_history, offered_history
SELECT series_id, date, * EXCLUDE (series_id, date), $calendar
FROM (SELECT 'kept' AS action, * FROM hourly_history ANTI JOIN offered_history USING (series_id, date)
      UNION ALL
      SELECT 'ignored', * FROM hourly_history SEMI JOIN offered_history USING (series_id, date)
      UNION ALL
      SELECT 'inserted', * FROM offered_history ANTI JOIN hourly_history USING (series_id, date))
