-- uses: history_rows
SELECT series_id, edge, position::INT AS position, row_id, date, coast, lmp, temp
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date, row_id) AS earliest,
             row_number() OVER (PARTITION BY series_id ORDER BY date DESC, row_id DESC) AS latest
      FROM history_rows WHERE date IS NOT NULL)
UNPIVOT (position FOR edge IN (earliest, latest))
WHERE position <= 24
