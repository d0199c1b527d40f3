-- uses: standardize_times
SELECT ticker, date_trunc('hour', wall_clock) AS hour, count(DISTINCT row_id) AS n_bars,
       first(if(close_price $is_nan, NULL, close_price) ORDER BY wall_clock DESC, row_id DESC) AS close
FROM standardize_times JOIN stock_bars USING (row_id, ticker)
WHERE wall_clock >= TIMESTAMP '2025-06-12' AND wall_clock < TIMESTAMP '2025-06-20'
GROUP BY ALL
