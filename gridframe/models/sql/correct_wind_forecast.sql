-- uses: renewable_forecast_rows, hourly_renewable_means
WITH forecasts AS (
    SELECT series_id, time AS date, wind FROM renewable_forecast_rows
    WHERE published IS NOT NULL AND time = date_trunc('hour', time)
    QUALIFY row_number() OVER (PARTITION BY series_id, time ORDER BY published DESC, row_id DESC) = 1
        AND wind IS NOT NULL),
fits AS (
    SELECT series_id, count(*) AS n, n >= 24 AND count(DISTINCT wind) > 1 AS is_usable,
           regr_intercept(actual_wind_mw, wind) AS a, regr_slope(actual_wind_mw, wind) AS b
    FROM forecasts JOIN hourly_renewable_means USING (series_id, date)
    WHERE date < TIMESTAMP '2025-11-04' AND actual_wind_mw IS NOT NULL
    GROUP BY series_id)
SELECT series_id, date, wind AS wind_forecast_mw, coalesce(n, 0) AS n_pairs,
       if(is_usable, a, 0) AS intercept, if(is_usable, b, 1) AS slope,
       greatest(0, intercept + slope * wind) AS corrected_mw
FROM forecasts LEFT JOIN fits USING (series_id)
WHERE date >= TIMESTAMP '2025-11-04'
