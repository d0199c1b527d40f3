-- uses: hourly_history, reindex_history
SELECT *, last_value(value IGNORE NULLS) OVER (line ORDER BY date) AS earlier,
       last_value(value IGNORE NULLS) OVER (line ORDER BY date DESC) AS later
FROM (SELECT grid.* EXCLUDE (location), hourly_history.date IS NULL AS is_added
      FROM reindex_history AS grid LEFT JOIN hourly_history USING (series_id, date))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (series_id, date, is_added))))
WINDOW line AS (PARTITION BY series_id, measure)
