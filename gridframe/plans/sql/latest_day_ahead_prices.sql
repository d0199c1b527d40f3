-- uses: runs, price_rows
SELECT series_id, location, date_trunc('hour', time) AS date, market_day,
       first(spp ORDER BY row_id) AS lmp
FROM (FROM price_rows JOIN runs ON run = 'usual' AND published <= as_of
      WHERE market = 'DAY_AHEAD_HOURLY' AND location_type = 'Trading Hub'
      QUALIFY market_day = max(market_day) OVER (PARTITION BY series_id))
WHERE location IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
