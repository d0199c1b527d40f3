-- uses: scale_forecast_features
SELECT series_id, date, min(date) OVER run AS first_date,
       date > first_date + INTERVAL 23 HOUR AS has_gap, list(scaled) OVER run AS features
FROM (SELECT series_id, date, list_value(*COLUMNS(* EXCLUDE (series_id, date))) AS scaled
      FROM scale_forecast_features)
WINDOW run AS (PARTITION BY series_id ORDER BY date ROWS 23 PRECEDING)
QUALIFY count(*) OVER run = 24
