-- uses: load_rows
WITH complete AS (
    FROM load_rows WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, time, published ORDER BY row_id DESC) = 1),
publications AS (SELECT series_id, published, min(time) AS start FROM complete GROUP BY ALL)
SELECT series_id, time AS date, published AS publish_time, coast, system_total
FROM complete
WHERE NOT EXISTS (SELECT 1 FROM publications AS later
                  WHERE later.series_id = complete.series_id
                    AND later.published > complete.published AND later.start <= complete.time)
