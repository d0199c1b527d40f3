-- uses: conform_features, fit_minmax
FROM (FROM conform_features
      UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (series_id, date)))))
LEFT JOIN fit_minmax USING (series_id, feature)
