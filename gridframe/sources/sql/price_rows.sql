SELECT row_id, series_id, timezone('UTC', price_time) AS time,
       timezone('UTC', publish_time) AS published, location, location_type, market, market_day,
       if(spp $is_nan, NULL, spp) AS spp
FROM hub_prices
