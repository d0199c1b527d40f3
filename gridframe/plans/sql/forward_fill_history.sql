-- uses: history_grid_neighbours
FROM (SELECT series_id, date, is_added, measure, earlier,
             (count(earlier) OVER hour - count(value) OVER hour)::INT AS n_filled
      FROM history_grid_neighbours WINDOW hour AS (PARTITION BY series_id, date))
PIVOT (first(earlier)
       FOR measure IN (coast, system_total, lmp, actual_wind_mw, actual_solar_mw, $weather))
