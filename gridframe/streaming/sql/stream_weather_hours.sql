-- uses: newest_weather_hours
FROM newest_weather_hours
