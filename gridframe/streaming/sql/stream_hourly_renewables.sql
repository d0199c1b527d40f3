-- uses: hourly_renewable_means
SELECT * EXCLUDE (n_wind, n_solar) FROM hourly_renewable_means WHERE n_wind > 0 AND n_solar > 0
