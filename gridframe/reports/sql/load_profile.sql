-- uses: hourly_history
SELECT series_id, is_weekend, hour, count(*) AS n_hours, avg(coast) AS mean_coast,
       median(coast) AS median_coast, min(coast) AS min_coast, max(coast) AS max_coast,
       mean_coast / nullif(first(series_mean), 0) AS relative_load
FROM (SELECT series_id, coast, avg(coast) OVER (PARTITION BY series_id) AS series_mean, $calendar
      FROM hourly_history WHERE coast IS NOT NULL)
GROUP BY series_id, is_weekend, hour
