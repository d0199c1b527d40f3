-- uses: flatten_weather
SELECT series_id, date_trunc('hour', w.date) AS date, response_id, request_kind, $weather
FROM flatten_weather AS w WHERE w.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, date_trunc('hour', w.date)
                           ORDER BY fetched_at DESC, response_id DESC, day_pos, hour_pos) = 1
