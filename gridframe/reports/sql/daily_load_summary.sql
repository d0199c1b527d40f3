-- uses: hourly_history
SELECT series_id, local_day, count(*) AS n_hours,
       ((epoch(timezone('America/Chicago', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('America/Chicago', local_day::TIMESTAMP))) / 3600)::INT AS expected_hours,
       sum(coast) AS energy_mwh, max(coast) AS peak_mw,
       first(date ORDER BY coast DESC, date) AS peak_date,
       first(temp ORDER BY coast DESC, date) AS peak_temp,
       sum(coast * lmp) / nullif(sum(coast) FILTER (WHERE lmp IS NOT NULL), 0) AS weighted_lmp
FROM (SELECT *, timezone('America/Chicago', timezone('UTC', date))::DATE AS local_day
      FROM hourly_history WHERE coast IS NOT NULL)
GROUP BY series_id, local_day
