-- uses: history_grid_neighbours
FROM (SELECT series_id, date, is_added, measure, coalesce(earlier, later) AS result,
             (count(result) OVER hour - count(value) OVER hour)::INT AS n_filled
      FROM history_grid_neighbours WINDOW hour AS (PARTITION BY series_id, date))
PIVOT (first(result)
       FOR measure IN (coast, system_total, lmp, actual_wind_mw, actual_solar_mw, $weather))
