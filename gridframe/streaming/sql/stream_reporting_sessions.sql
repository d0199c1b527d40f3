-- uses: reading_rows
WITH reported AS (
    SELECT *, lag(time) OVER (PARTITION BY series_id ORDER BY time) AS before
    FROM (SELECT DISTINCT series_id, time FROM reading_rows
          WHERE time IS NOT NULL AND coalesce(wind, solar) IS NOT NULL))
SELECT series_id, min(time) AS first_time, max(time) AS last_time, count(*) AS n_intervals
FROM (SELECT *, count(*) FILTER (WHERE time > before + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY series_id ORDER BY time) AS session
      FROM reported)
GROUP BY series_id, session
