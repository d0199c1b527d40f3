-- uses: load_rows, renewable_forecast_rows, price_rows
WITH chosen AS (
    SELECT *, date_trunc('hour', time) AS date,
           timezone('America/Chicago', timezone('UTC', date))::DATE - 1 + TIME '20:30:00' AS cutoff
    FROM (SELECT 'load' AS feed, * FROM load_rows
          UNION ALL BY NAME SELECT 'renewables' AS feed, * FROM renewable_forecast_rows
          UNION ALL BY NAME
          SELECT 'price' AS feed, * FROM price_rows JOIN grid_series USING (series_id)
          WHERE market = 'DAY_AHEAD_HOURLY' AND location_type = 'Trading Hub' AND location = hub)
    WHERE published <= cutoff
    WINDOW same AS (PARTITION BY feed, series_id, date)
    QUALIFY if(feed = 'price', row_number() OVER (same ORDER BY row_id),
               row_number() OVER (same ORDER BY time, published DESC, row_id DESC)) = 1)
SELECT series_id, date, l.cutoff, l.published AS load_published, l.coast, l.system_total,
       r.wind AS wind_forecast_mw, r.solar AS solar_forecast_mw, p.spp AS lmp
FROM (FROM chosen WHERE feed = 'load') AS l
LEFT JOIN (FROM chosen WHERE feed = 'renewables') AS r USING (series_id, date)
LEFT JOIN (FROM chosen WHERE feed = 'price') AS p USING (series_id, date)
