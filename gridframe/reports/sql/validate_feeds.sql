-- uses: load_rows, price_rows, reading_rows, renewable_forecast_rows
WITH all_rows AS (
    SELECT 'load_forecasts' AS feed, *, coast IS NULL OR system_total IS NULL AS lacks FROM load_rows
    UNION ALL BY NAME SELECT 'hub_prices' AS feed, *, spp IS NULL AS lacks FROM price_rows
    UNION ALL BY NAME
    SELECT 'wind_solar_readings' AS feed, *, wind IS NULL OR solar IS NULL AS lacks FROM reading_rows
    UNION ALL BY NAME
    SELECT 'wind_solar_forecasts' AS feed, *, wind IS NULL OR solar IS NULL AS lacks
    FROM renewable_forecast_rows),
judged AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY feed, row_id) > 1 THEN 'repeat'
        WHEN time IS NULL OR published IS NULL THEN 'no_time'
        WHEN series_id NOT IN (SELECT series_id FROM grid_series) THEN 'unlisted'
        WHEN row_id < max(row_id) OVER (PARTITION BY feed, series_id, time, published, location, market)
            THEN 'superseded'
        WHEN lacks THEN 'missing_value' ELSE 'ok' END AS status
    FROM all_rows)
SELECT feed, series_id, status, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
FROM judged GROUP BY ALL
