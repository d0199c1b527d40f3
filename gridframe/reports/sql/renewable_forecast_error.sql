-- uses: renewable_forecast_rows, hourly_renewable_means
WITH pairs AS (
    SELECT f.series_id, floor(epoch(time - published) / 86400)::INT AS lead_days,
           f.wind - actual_wind_mw AS wind, f.solar - actual_solar_mw AS solar
    FROM renewable_forecast_rows AS f
    JOIN hourly_renewable_means AS a ON a.series_id = f.series_id AND a.date = time
    WHERE published <= time
    QUALIFY row_number() OVER (PARTITION BY f.series_id, time, published ORDER BY row_id DESC) = 1)
SELECT series_id, resource, lead_days, count(*) AS n_pairs, avg(miss) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM pairs UNPIVOT (miss FOR resource IN (wind, solar))
GROUP BY ALL
