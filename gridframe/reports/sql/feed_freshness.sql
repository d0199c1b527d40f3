-- uses: runs
WITH publications AS (
    SELECT 'load_forecasts' AS feed, series_id, publish_time FROM load_forecasts
    UNION ALL SELECT 'hub_prices', series_id, publish_time FROM hub_prices
    UNION ALL SELECT 'wind_solar_readings', series_id, publish_time FROM wind_solar_readings
    UNION ALL SELECT 'wind_solar_forecasts', series_id, publish_time FROM wind_solar_forecasts
    UNION ALL SELECT 'weather_responses', series_id, fetched_at FROM weather_responses),
expected AS (
    SELECT series_id, as_of, unnest(['load_forecasts', 'hub_prices', 'wind_solar_readings',
                                     'wind_solar_forecasts', 'weather_responses']) AS feed
    FROM grid_series JOIN runs ON run = 'usual')
SELECT series_id, feed, max(published) FILTER (WHERE published <= as_of) AS last_published,
       floor(epoch(as_of - last_published) / 60)::BIGINT AS age_minutes
FROM expected
LEFT JOIN (SELECT *, timezone('UTC', publish_time) AS published FROM publications)
    USING (series_id, feed)
GROUP BY series_id, feed, as_of
