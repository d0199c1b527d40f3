-- uses: market_hours
SELECT series_id, location, timezone('America/Chicago', timezone('UTC', date))::DATE AS local_day,
       count(*) AS n_hours, avg(r.lmp) AS mean_real_time, avg(d.lmp) AS mean_day_ahead,
       avg(abs(r.lmp - d.lmp)) AS mean_abs_spread, max(abs(r.lmp - d.lmp)) AS max_abs_spread
FROM market_hours AS r JOIN market_hours AS d USING (series_id, location, date)
WHERE r.source = 'real_time' AND d.source = 'day_ahead' AND r.lmp IS NOT NULL AND d.lmp IS NOT NULL
GROUP BY ALL
