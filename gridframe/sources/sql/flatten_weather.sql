-- uses: weather_documents
WITH days AS (
    SELECT * EXCLUDE (document), unnest(document -> '$.days[*]') AS day,
           generate_subscripts(document -> '$.days[*]', 1) - 1 AS day_pos
    FROM weather_documents),
hours AS (
    SELECT * EXCLUDE (day), day ->> 'datetime' AS day_text, unnest(day -> '$.hours[*]') AS element,
           generate_subscripts(day -> '$.hours[*]', 1) - 1 AS hour_pos
    FROM days),
typed AS (
    SELECT *, day_text || ' ' || (element ->> 'datetime') AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(text AS TIMESTAMP) END AS wall_clock,
           [CASE WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN value::DOUBLE END
            FOR value IN json_extract(element, string_split('$weather', ', '))] AS m
    FROM hours),
readings AS (
    -- Chicago is five or six hours behind UTC; these are the instants that show the wall clock.
    SELECT *, [t FOR t IN [wall_clock + INTERVAL 5 HOUR, wall_clock + INTERVAL 6 HOUR]
               IF timezone('America/Chicago', timezone('UTC', t)) = wall_clock] AS instants
    FROM typed)
SELECT response_id, day_pos::INT AS day_pos, hour_pos::INT AS hour_pos, series_id, request_kind,
       fetched_at, wall_clock,
       CASE len(instants) WHEN 1 THEN instants[1]
            WHEN 0 THEN date_trunc('hour', wall_clock) + INTERVAL 6 HOUR END AS date,
       m[1] AS temp, m[2] AS dew, m[3] AS humidity, m[4] AS precip, m[5] AS snow, m[6] AS windspeed,
       m[7] AS pressure, m[8] AS cloudcover, m[9] AS visibility, m[10] AS solarradiation,
       m[11] AS solarenergy
FROM readings
