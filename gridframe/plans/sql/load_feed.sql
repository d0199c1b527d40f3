-- uses: run_load
SELECT series_id, time AS date, side, coast, system_total FROM run_load WHERE run = 'usual'
