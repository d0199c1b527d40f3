-- uses: runs, price_rows
WITH known AS (
    SELECT *, max(market_day) FILTER (WHERE market = 'DAY_AHEAD_HOURLY')
                  OVER (PARTITION BY run, series_id) AS latest_day
    FROM runs JOIN price_rows ON published <= as_of
    WHERE location_type = 'Trading Hub'),
ranked AS (
    SELECT known.*, date_trunc('hour', time) AS date,
           CASE WHEN market = 'REAL_TIME_15_MIN' AND market_day BETWEEN today - 1 AND today THEN 1
                WHEN market = 'DAY_AHEAD_HOURLY' AND market_day = today THEN 2
                WHEN market = 'DAY_AHEAD_HOURLY' AND market_day = latest_day THEN 3 END AS source
    FROM known JOIN grid_series USING (series_id)
    WHERE location = hub AND time IS NOT NULL)
SELECT run, series_id, date, if(date <= as_of, 'past', 'forecast') AS side,
       if(source = 1, avg(spp), first(spp ORDER BY row_id)) AS lmp, location
FROM ranked WHERE source IS NOT NULL
GROUP BY run, as_of, series_id, date, location, source
QUALIFY source = min(source) OVER (PARTITION BY run, series_id, date)
