-- uses: runs, load_rows
SELECT run, series_id, time, date_trunc('hour', time) AS date,
       if(time <= as_of, 'past', 'forecast') AS side, coast, system_total
FROM runs JOIN load_rows ON published <= as_of
WHERE timezone('America/Chicago', timezone('UTC', time))::DATE - local_today BETWEEN -1 AND 4
QUALIFY row_number() OVER (PARTITION BY run, series_id, time
                           ORDER BY published DESC, row_id DESC) = 1
    AND coast IS NOT NULL AND system_total IS NOT NULL
