-- Silver weather: one reading per (observation_time, latitude, longitude), least measures first.
WITH readings AS (
    SELECT latitude, longitude,
           "current".temperature_2m AS temperature, "current".precipitation AS precipitation,
           "current".wind_speed_10m AS wind_speed,
           TRY_CAST("current"."time" AS TIMESTAMP) AS observation_time
    FROM weather_current
)
SELECT latitude, longitude, temperature, precipitation, wind_speed, observation_time,
       CAST(observation_time AS DATE) AS dt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY observation_time, latitude, longitude
        ORDER BY temperature NULLS LAST, precipitation NULLS LAST, wind_speed NULLS LAST) AS rn
    FROM readings WHERE observation_time IS NOT NULL)
WHERE rn = 1
