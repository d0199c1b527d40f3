-- uses: refresh_tables
SELECT table_name, series_id, count(*) AS n_rows, count(DISTINCT date) AS n_hours,
       min(date) AS first_date, max(date) AS last_date, sum(coast) AS coast_sum,
       1::BIGINT AS log_rows
FROM refresh_tables GROUP BY table_name, series_id
