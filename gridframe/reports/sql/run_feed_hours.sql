-- uses: run_load, run_prices, run_renewables, run_weather, run_features
FROM (SELECT run, series_id, 'load' AS feed, side, date FROM run_load
      UNION ALL SELECT run, series_id, 'price', side, date FROM run_prices
      UNION ALL SELECT run, series_id, 'renewables', side, date FROM run_renewables
      UNION ALL SELECT run, series_id, 'weather', side, date FROM run_weather
      UNION ALL SELECT run, series_id, 'joined', side, date FROM run_features)
WHERE run = 'usual'
