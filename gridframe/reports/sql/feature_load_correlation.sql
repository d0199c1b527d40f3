-- uses: hourly_history
SELECT series_id, feature, regr_count(coast, value)::BIGINT AS n_pairs,
       CASE WHEN n_pairs >= 3 AND count(DISTINCT value) FILTER (WHERE coast IS NOT NULL) > 1
                 AND count(DISTINCT coast) FILTER (WHERE value IS NOT NULL) > 1
            THEN corr(coast, value) END AS correlation
FROM hourly_history
UNPIVOT INCLUDE NULLS (value FOR feature IN (lmp, actual_wind_mw, actual_solar_mw, $weather))
GROUP BY series_id, feature
