-- uses: market_hours
FROM market_hours
QUALIFY source = 'real_time' OR count(*) OVER (PARTITION BY series_id, location, date) = 1
