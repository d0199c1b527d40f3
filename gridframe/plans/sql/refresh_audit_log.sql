-- uses: runs, run_batches, refresh_tables
WITH offers AS (
    SELECT run, table_name, series_id, count(*) AS batch_hours, min(date) AS first_date,
           max(date) AS last_date
    FROM run_batches GROUP BY ALL),
held AS (
    SELECT 'usual' AS run, table_name, series_id, date FROM refresh_tables
    UNION
    SELECT 'day_after', table_name, series_id, date
    FROM refresh_tables
    LEFT JOIN (FROM offers WHERE run = 'day_after') USING (table_name, series_id)
    WHERE table_name = 'history' OR first_date IS NULL OR date < first_date
    UNION
    SELECT run, table_name, series_id, date FROM run_batches WHERE run = 'day_after')
SELECT as_of, table_name, series_id, coalesce(batch_hours, 0) AS batch_hours, first_date, last_date,
       total_rows, strftime(as_of - INTERVAL 6 HOUR, '%Y-%m-%d %H:%M:%S CST') AS logged_at
FROM (SELECT run, table_name, series_id, count(*) AS total_rows FROM held GROUP BY ALL)
LEFT JOIN offers USING (run, table_name, series_id)
JOIN runs USING (run)
