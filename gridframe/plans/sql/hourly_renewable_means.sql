-- uses: reading_rows
SELECT series_id, date_trunc('hour', time) AS date, count(*) AS n_intervals, count(wind) AS n_wind,
       count(solar) AS n_solar, avg(wind) AS actual_wind_mw, avg(solar) AS actual_solar_mw
FROM (FROM reading_rows WHERE time IS NOT NULL AND published IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series_id, time
                                 ORDER BY published DESC, row_id DESC) = 1)
GROUP BY ALL
