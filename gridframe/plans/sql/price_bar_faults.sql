-- uses: standardize_times, bar_hours, regular_price_series
SELECT ticker, coalesce(COLUMNS('^n_'), 0)
FROM (SELECT ticker, count(*) AS n_unreadable
      FROM standardize_times WHERE wall_clock IS NULL GROUP BY ticker)
FULL JOIN (SELECT ticker, count(*) AS n_crowded_hours
           FROM bar_hours WHERE n_bars > 1 GROUP BY ticker) USING (ticker)
FULL JOIN (SELECT ticker, count(*) - count(price) AS n_null_prices
           FROM regular_price_series GROUP BY ticker) USING (ticker)
