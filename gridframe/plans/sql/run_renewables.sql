-- uses: runs, reading_rows, renewable_forecast_rows
WITH newest AS (
    SELECT *, date_trunc('hour', time) AS date, (time - INTERVAL 5 HOUR)::DATE - today AS days_ahead
    FROM runs JOIN (SELECT 'past' AS side, * FROM reading_rows UNION ALL
                    SELECT 'forecast', * FROM renewable_forecast_rows) ON published <= as_of
    QUALIFY row_number() OVER (PARTITION BY run, side, series_id, time
                               ORDER BY published DESC, row_id DESC) = 1)
SELECT run, series_id, date, side,
       if(side = 'past', avg(wind), first(wind ORDER BY time)) AS wind_mw,
       if(side = 'past', avg(solar), first(solar ORDER BY time)) AS solar_mw
FROM newest
WHERE if(side = 'past', days_ahead BETWEEN -1 AND 0, days_ahead BETWEEN 0 AND 7)
GROUP BY run, series_id, date, side
HAVING wind_mw IS NOT NULL AND solar_mw IS NOT NULL
