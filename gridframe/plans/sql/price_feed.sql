-- uses: run_prices
SELECT series_id, date, side, lmp, location FROM run_prices WHERE run = 'usual'
