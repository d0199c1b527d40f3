-- uses: hourly_history, import_history_csv
SELECT series_id, date, line_id, * EXCLUDE (series_id, date, line_id, status)
FROM (FROM hourly_history UNION ALL BY NAME FROM import_history_csv WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY line_id NULLS FIRST) = 1
