-- uses: load_rows
WITH hours AS (
    SELECT DISTINCT series_id, date_trunc('hour', time) AS date FROM load_rows WHERE time IS NOT NULL)
SELECT series_id, date, zone, $calendar_of_clock
FROM (SELECT *, 'UTC-5' AS zone, date - INTERVAL 5 HOUR AS clock FROM hours
      UNION ALL
      SELECT *, 'America/Chicago', timezone('America/Chicago', timezone('UTC', date)) FROM hours)
