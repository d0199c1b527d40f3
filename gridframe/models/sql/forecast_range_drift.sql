-- uses: forecast_values_with_range
SELECT series_id, feature, count(*) AS n_hours,
       count(*) FILTER (WHERE value IS NULL OR min_value IS NULL) AS n_unscalable,
       count(*) FILTER (WHERE value < min_value) AS n_below,
       count(*) FILTER (WHERE value > max_value) AS n_above,
       max(CASE WHEN value < min_value THEN min_value - value
                WHEN value > max_value THEN value - max_value
                WHEN value IS NOT NULL THEN 0 END / scale_range) AS worst_excess
FROM forecast_values_with_range GROUP BY ALL
