-- uses: hourly_history
WITH stored_runs AS (
    SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS length
    FROM (SELECT *, date - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY date)) AS origin
          FROM hourly_history)
    GROUP BY series_id, origin)
SELECT series_id, last_date + INTERVAL 1 HOUR AS gap_start,
       lead(first_date) OVER (PARTITION BY series_id ORDER BY first_date) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', gap_start, gap_end) + 1 AS n_hours, length AS hours_before
FROM stored_runs QUALIFY gap_end IS NOT NULL
