-- uses: hourly_forecast
SELECT series_id, date, temp, dew, humidity, precip, snow, windspeed, pressure AS sealevelpressure,
       cloudcover, visibility, solarradiation, solarenergy, lmp, wind_forecast_mw AS actual_wind_mw,
       solar_forecast_mw AS actual_solar_mw, year, month, day, dayofweek, hour, is_weekend,
       0 AS is_hurricane, hour_sin
FROM (SELECT *, $calendar FROM hourly_forecast)
