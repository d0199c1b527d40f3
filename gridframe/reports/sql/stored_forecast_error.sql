-- uses: hourly_history, hourly_forecast
WITH cells AS (
    FROM (SELECT true AS is_actual, * FROM hourly_history UNION ALL SELECT false, * FROM hourly_forecast)
    UNPIVOT (value FOR measure IN (coast, system_total, lmp, actual_wind_mw, actual_solar_mw, $weather)))
SELECT series_id, measure, count(*) AS n_pairs, avg(f.value) AS mean_forecast,
       avg(a.value) AS mean_actual, avg(abs(f.value - a.value)) AS mae,
       max(abs(f.value - a.value)) AS max_error
FROM cells AS f JOIN cells AS a USING (series_id, date, measure)
WHERE a.is_actual AND NOT f.is_actual
GROUP BY ALL
