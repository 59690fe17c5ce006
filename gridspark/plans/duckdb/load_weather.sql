SELECT * FROM stored_weather
