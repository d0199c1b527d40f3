-- uses: load_rows, renewable_forecast_rows
WITH counting AS (
    SELECT *, date_trunc('hour', time) AS date
    FROM (SELECT true AS is_load, * FROM load_rows
          UNION ALL BY NAME SELECT false AS is_load, * FROM renewable_forecast_rows)
    WHERE time IS NOT NULL AND published IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_load, series_id, date
                               ORDER BY time, published DESC, row_id DESC) = 1)
SELECT series_id, date, l.coast, l.system_total, r.wind AS wind_forecast_mw,
       r.solar AS solar_forecast_mw, l.published AS load_published,
       r.published AS renewables_published
FROM counting AS l JOIN counting AS r USING (series_id, date)
WHERE l.coast IS NOT NULL AND l.system_total IS NOT NULL
  AND r.wind IS NOT NULL AND r.solar IS NOT NULL
