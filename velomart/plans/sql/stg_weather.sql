-- Staging weather: coordinates as lat and lng, observation time dropped.
SELECT latitude AS lat, longitude AS lng, temperature, precipitation, wind_speed, dt FROM {clean_weather} AS w
