-- uses: price_rows
SELECT series_id, location, date_trunc('hour', time) AS date,
       if(market = 'REAL_TIME_15_MIN', 'real_time', 'day_ahead') AS source,
       if(market = 'REAL_TIME_15_MIN', avg(spp), first(spp ORDER BY row_id)) AS lmp,
       count(*) AS n_rows
FROM price_rows
WHERE location_type = 'Trading Hub' AND market IN ('REAL_TIME_15_MIN', 'DAY_AHEAD_HOURLY')
  AND location IS NOT NULL AND time IS NOT NULL AND published IS NOT NULL
GROUP BY series_id, location, date, market
