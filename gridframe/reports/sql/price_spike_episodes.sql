-- uses: price_rows
WITH high AS (
    SELECT series_id, time, spp FROM price_rows JOIN grid_series USING (series_id)
    WHERE market = 'REAL_TIME_15_MIN' AND location_type = 'Trading Hub' AND location = hub
      AND time IS NOT NULL AND published IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, time ORDER BY published DESC, row_id DESC) = 1
        AND spp >= 200),
numbered AS (
    SELECT *, count(*) FILTER (WHERE time > before + INTERVAL 15 MINUTE)
                  OVER (PARTITION BY series_id ORDER BY time) AS episode
    FROM (SELECT *, lag(time) OVER (PARTITION BY series_id ORDER BY time) AS before FROM high))
SELECT series_id, min(time) AS first_time, max(time) AS last_time, count(*) AS n_intervals,
       avg(spp) AS mean_price, max(spp) AS peak_price, first(time ORDER BY spp DESC, time) AS peak_time
FROM numbered GROUP BY series_id, episode
