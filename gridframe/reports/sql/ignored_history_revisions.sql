-- uses: hourly_history, offered_history
WITH cells AS (
    FROM (SELECT true AS is_stored, * FROM hourly_history UNION ALL SELECT false, * FROM offered_history)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        coast, system_total, lmp, actual_wind_mw, actual_solar_mw, $weather)))
SELECT series_id, date, measure, stored.value AS stored_value, feed.value AS feed_value
FROM cells AS stored JOIN cells AS feed USING (series_id, date, measure)
WHERE stored.is_stored AND NOT feed.is_stored
  AND ((stored.value IS NULL) != (feed.value IS NULL) OR abs(stored.value - feed.value) > 1e-6)
