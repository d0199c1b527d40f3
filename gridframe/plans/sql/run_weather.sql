-- uses: runs, weather_documents, flatten_weather
WITH newest AS (
    SELECT run, as_of, response_id
    FROM runs JOIN weather_documents ON fetched_at <= as_of
    WHERE request_kind IN ('yesterday', 'next7days')
    QUALIFY row_number() OVER (PARTITION BY run, series_id, request_kind
                               ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT run, series_id, w.date AS time, date_trunc('hour', w.date) AS date,
       if(w.date <= as_of, 'past', 'forecast') AS side,
       [if(request_kind = 'yesterday', 0, 1), day_pos, hour_pos] AS place, $weather
FROM newest JOIN flatten_weather AS w USING (response_id)
WHERE w.date IS NOT NULL
