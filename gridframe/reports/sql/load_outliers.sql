-- uses: hourly_history
WITH compared AS (
    SELECT series_id, date, coast, median(coast) OVER same_hour AS typical
    FROM hourly_history WHERE coast IS NOT NULL
    WINDOW same_hour AS (PARTITION BY series_id, hour(date))
    QUALIFY count(*) OVER same_hour >= 7)
SELECT *, median(abs(coast - typical)) OVER (PARTITION BY series_id) AS spread,
       (coast - typical) / (1.4826 * spread) AS score
FROM compared QUALIFY spread > 0 AND abs(score) > 5
