-- uses: weather_documents, flatten_weather
WITH counts AS (
    SELECT response_id, count(*) AS n_hours, count(*) - count(wall_clock) AS n_bad_time,
           count(wall_clock) - count(date) AS n_ambiguous,
           count(*) FILTER (WHERE timezone('America/Chicago', timezone('UTC', date)) != wall_clock)
               AS n_skipped,
           count(*) FILTER (WHERE list_count([$weather]) < 11) AS n_incomplete
    FROM flatten_weather GROUP BY response_id)
SELECT response_id, series_id,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN counts.n_hours IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(json_array_length(document, '$.days'), 0)::BIGINT AS n_days,
       coalesce(COLUMNS('^n_'), 0)
FROM weather_documents LEFT JOIN counts USING (response_id)
