-- uses: run_feed_hours
WITH coming AS (FROM run_feed_hours WHERE side = 'forecast'),
ends AS (
    SELECT series_id, feed, max(date) AS last_date
    FROM (SELECT series_id, unnest(['load', 'price', 'renewables', 'weather']) AS feed
          FROM (SELECT DISTINCT series_id FROM coming))
    LEFT JOIN coming USING (series_id, feed)
    GROUP BY ALL)
SELECT series_id, feed AS limiting_feed, last_date,
       date_diff('hour', last_date, lead(last_date) OVER shortest_first) AS hours_to_gain
FROM ends WINDOW shortest_first AS (PARTITION BY series_id ORDER BY last_date NULLS FIRST, feed)
QUALIFY row_number() OVER shortest_first = 1
