SELECT row_id, ticker,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
            THEN try_cast(text[:19] AS TIMESTAMP) END AS wall_clock,
       wall_clock - to_minutes(coalesce(
           try_cast(text[20:22] AS INT) * 60 + try_cast(text[20] || text[24:] AS INT), 0)) AS instant,
       date_trunc('hour', instant) AS date,
       strftime(date - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS date_text
FROM (SELECT DISTINCT row_id, ticker, trim(bar_time, ' ') AS text FROM stock_bars)
