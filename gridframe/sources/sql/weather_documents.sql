-- DuckDB forgives trailing commas, which JSON does not.
SELECT DISTINCT response_id, series_id, request_kind, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(body, ',\s*[\]}]') THEN body END AS document
FROM weather_responses
