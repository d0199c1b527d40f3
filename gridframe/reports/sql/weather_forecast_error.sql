-- uses: flatten_weather
WITH dated AS (
    FROM flatten_weather WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, date ORDER BY day_pos, hour_pos) = 1),
observed AS (
    FROM dated WHERE request_kind = 'yesterday'
    QUALIFY row_number() OVER (PARTITION BY series_id, date
                               ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT series_id, measure, floor(epoch(date - f.fetched_at) / 86400)::INT AS lead_days,
       count(*) AS n_pairs, avg(abs(f.value - o.value)) AS mae,
       sqrt(avg(pow(f.value - o.value, 2))) AS rmse
FROM (FROM dated UNPIVOT (value FOR measure IN ($weather))) AS f
JOIN (FROM observed UNPIVOT (value FOR measure IN ($weather))) AS o USING (series_id, date, measure)
WHERE f.request_kind = 'next7days' AND f.fetched_at <= date
GROUP BY ALL
