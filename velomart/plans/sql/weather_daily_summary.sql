-- Daily weather per grid point.
SELECT latitude, longitude, dt, count(*) AS readings, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS mean_temp,
       sum(precipitation) AS total_precipitation, max(wind_speed) AS max_wind
FROM {clean_weather} AS w
GROUP BY latitude, longitude, dt
