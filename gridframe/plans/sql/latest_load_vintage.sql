-- uses: load_rows
SELECT series_id, time AS interval_start_utc, published AS publish_time, coast, system_total,
       count(DISTINCT published) OVER same AS n_vintages, min(published) OVER same AS first_published
FROM load_rows WHERE time IS NOT NULL AND published IS NOT NULL
WINDOW same AS (PARTITION BY series_id, time)
QUALIFY row_number() OVER (same ORDER BY published DESC, row_id DESC) = 1
