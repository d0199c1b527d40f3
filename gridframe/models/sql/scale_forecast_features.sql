-- uses: forecast_values_with_range
FROM (SELECT series_id, date, feature, (value - min_value) / scale_range AS scaled
      FROM forecast_values_with_range)
PIVOT (first(scaled) FOR feature IN (
    'temp', 'dew', 'humidity', 'precip', 'snow', 'windspeed', 'sealevelpressure', 'cloudcover',
    'visibility', 'solarradiation', 'solarenergy', 'lmp', 'actual_wind_mw', 'actual_solar_mw',
    'year', 'month', 'day', 'dayofweek', 'hour', 'is_weekend', 'is_hurricane', 'hour_sin'))
