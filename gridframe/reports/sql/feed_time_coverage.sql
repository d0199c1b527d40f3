-- uses: run_feed_hours
SELECT series_id, feed, side, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       count(DISTINCT date) AS n_hours
FROM run_feed_hours GROUP BY ALL
