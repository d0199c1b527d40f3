-- uses: run_weather
SELECT series_id, time AS date, side, $weather FROM run_weather WHERE run = 'usual'
