-- uses: run_feed_hours
SELECT series_id, side, date, count(*) FILTER (WHERE feed = 'load') AS n_load,
       count(*) FILTER (WHERE feed = 'price') AS n_price,
       count(*) FILTER (WHERE feed = 'renewables') AS n_renewables,
       count(*) FILTER (WHERE feed = 'weather') AS n_weather,
       count(*) FILTER (WHERE feed = 'joined') AS n_joined,
       if(n_joined = 0, 'lost', 'multiplied') AS outcome
FROM run_feed_hours GROUP BY series_id, side, date HAVING n_joined != 1
