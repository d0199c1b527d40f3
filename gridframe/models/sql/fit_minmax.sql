-- uses: hourly_history
WITH features AS (
    SELECT * EXCLUDE (date, system_total, location) RENAME (pressure AS sealevelpressure),
           0 AS is_hurricane, $calendar
    FROM hourly_history)
SELECT series_id, feature, count(value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, if(min_value = max_value, 1, max_value - min_value) AS scale_range
FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (series_id))))
GROUP BY series_id, feature
