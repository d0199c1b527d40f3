-- uses: hourly_history, hourly_forecast
WITH days AS (
    SELECT is_history, series_id, (date - INTERVAL 5 HOUR)::DATE AS day,
           list(temp ORDER BY date) AS curve
    FROM (SELECT true AS is_history, * FROM hourly_history UNION ALL SELECT false, * FROM hourly_forecast)
    GROUP BY ALL HAVING count(temp) = 24),
pairs AS (
    SELECT f.series_id, f.day AS forecast_day, h.series_id AS match_series_id, h.day AS match_day,
           round(list_distance(f.curve, h.curve), 11) AS distance
    FROM days AS f JOIN days AS h ON h.day < f.day
    WHERE h.is_history AND NOT f.is_history)
SELECT series_id, forecast_day,
       row_number() OVER (PARTITION BY series_id, forecast_day
                          ORDER BY distance, match_series_id, match_day)::INT AS position,
       match_series_id, match_day, distance
FROM pairs QUALIFY position <= 5
