-- uses: runs, run_features
SELECT run, as_of, if(side = 'past', 'history', 'forecast') AS table_name,
       run_features.* EXCLUDE (run, side, load_time, place)
FROM run_features JOIN runs USING (run)
QUALIFY row_number() OVER (PARTITION BY run, side, series_id, date ORDER BY load_time, place)
      = if(side = 'past', 1, count(*) OVER (PARTITION BY run, side, series_id, date))
