-- uses: bar_hours
SELECT ticker, strftime(hour, '%Y-%m-%d %H:%M:%S') AS date,
       coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY hour),
                last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY hour DESC)) AS price
FROM (SELECT DISTINCT ticker FROM bar_hours)
CROSS JOIN generate_series(TIMESTAMP '2025-06-12', TIMESTAMP '2025-06-20', INTERVAL 1 HOUR) g (hour)
LEFT JOIN bar_hours USING (ticker, hour)
