-- uses: hourly_history
WITH net AS (
    SELECT series_id, date, system_total - actual_wind_mw - actual_solar_mw AS net_load
    FROM hourly_history),
ramps AS (
    SELECT later.*, round(later.net_load - earlier.net_load, 3) AS ramp
    FROM net AS later JOIN net AS earlier
      ON earlier.series_id = later.series_id AND earlier.date = later.date - INTERVAL 1 HOUR)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ramp DESC, date)::INT AS position,
       date, net_load, ramp
FROM ramps WHERE ramp > 0 QUALIFY position <= 5
