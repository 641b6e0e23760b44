-- One row per hour and point from documents whose four hourly arrays have equal length.
WITH aligned AS (
    SELECT * FROM weather_hourly
    WHERE coalesce(len(hourly."time"), 0) = coalesce(len(hourly.temperature_2m), 0)
      AND coalesce(len(hourly."time"), 0) = coalesce(len(hourly.precipitation), 0)
      AND coalesce(len(hourly."time"), 0) = coalesce(len(hourly.wind_speed_10m), 0)
), positions AS (
    SELECT latitude, longitude, hourly, unnest(range(1, len(hourly."time") + 1)) AS i FROM aligned
)
SELECT latitude, longitude, TRY_CAST(hourly."time"[i] AS TIMESTAMP) AS observation_time,
       hourly.temperature_2m[i] AS temperature, hourly.precipitation[i] AS precipitation,
       hourly.wind_speed_10m[i] AS wind_speed,
       CAST(TRY_CAST(hourly."time"[i] AS TIMESTAMP) AS DATE) AS dt
FROM positions
