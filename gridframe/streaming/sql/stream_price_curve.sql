-- uses: merged_price_curve
SELECT series_id, date, location, source, lmp, n_rows
FROM merged_price_curve JOIN grid_series USING (series_id) WHERE location = hub
