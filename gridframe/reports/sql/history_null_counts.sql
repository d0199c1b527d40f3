-- uses: history_rows
SELECT series_id, column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_missing) AS n_missing,
       n_missing / n_rows AS missing_share
FROM (SELECT series_id, COLUMNS(* EXCLUDE (row_id, series_id)) IS NULL FROM history_rows)
UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (series_id))))
GROUP BY series_id, column_name
