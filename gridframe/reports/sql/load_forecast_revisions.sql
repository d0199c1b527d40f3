-- uses: load_rows, latest_load_vintage
SELECT earlier.series_id, floor(epoch(time - published) / 86400)::INT AS lead_days,
       count(*) AS n_pairs, avg(earlier.coast) AS mean_earlier, avg(final.coast) AS mean_final,
       avg(abs(earlier.coast - final.coast)) AS mean_abs_revision,
       max(abs(earlier.coast - final.coast)) AS max_abs_revision
FROM (FROM load_rows
      QUALIFY row_number() OVER (PARTITION BY series_id, time, published ORDER BY row_id DESC) = 1
     ) AS earlier
JOIN latest_load_vintage AS final ON final.series_id = earlier.series_id AND interval_start_utc = time
WHERE published < final.publish_time AND published <= time
  AND earlier.coast IS NOT NULL AND final.coast IS NOT NULL
GROUP BY ALL
