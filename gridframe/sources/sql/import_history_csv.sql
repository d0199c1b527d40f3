WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}') AS has_fields,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM history_csv_lines),
checked AS (
    SELECT *, trim(f[3], ' ') AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                             || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                THEN try_cast(text[:19] AS TIMESTAMP) - to_minutes(coalesce(
                     try_cast(text[20:22] AS INT) * 60 + try_cast(text[20] || text[24:] AS INT), 0))
           END AS instant,
           CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN starts_with(line_text, 'coast,') THEN 'header'
                WHEN NOT has_fields THEN 'bad_fields'
                WHEN instant IS NULL THEN 'bad_date'
                WHEN NOT list_bool_and([
                    regexp_full_match(x, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)? *')
                    FOR x IN f[1:2] || f[4:4] || f[6:]]) THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM split),
typed AS (
    SELECT *, CASE WHEN status = 'ok'
                   THEN [nullif(try_cast(x AS DOUBLE), 'NaN') FOR x IN f] END AS m
    FROM checked)
SELECT line_id, series_id, status,
       CASE WHEN status = 'ok' THEN date_trunc('hour', instant) END AS date,
       m[1] AS coast, m[2] AS system_total, m[4] AS lmp,
       CASE WHEN status = 'ok' THEN nullif(f[5], '') END AS location,
       m[6] AS actual_wind_mw, m[7] AS actual_solar_mw, m[8] AS temp, m[9] AS dew,
       m[10] AS humidity, m[11] AS precip, m[12] AS snow, m[13] AS windspeed, m[14] AS pressure,
       m[15] AS cloudcover, m[16] AS visibility, m[17] AS solarradiation, m[18] AS solarenergy
FROM typed
