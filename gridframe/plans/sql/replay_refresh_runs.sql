-- uses: run_batches
SELECT table_name, series_id, date, as_of AS written_as_of,
       * EXCLUDE (run, as_of, table_name, series_id, date), $calendar
FROM run_batches AS offered
WHERE NOT EXISTS (
    SELECT 1 FROM run_batches AS other
    WHERE other.table_name = offered.table_name AND other.series_id = offered.series_id
      AND if(offered.table_name = 'history',
             other.as_of < offered.as_of AND other.date = offered.date,
             other.as_of > offered.as_of AND other.date <= offered.date))
