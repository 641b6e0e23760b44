-- Trips per hour by rain and temperature band.
WITH hw AS (
    SELECT date_trunc('hour', observation_time) AS hour, avg(temperature) AS mean_temp,
           sum(precipitation) AS rain_mm
    FROM {clean_weather} AS w GROUP BY 1
), th AS (
    SELECT date_trunc('hour', started_at) AS hour, count(*) AS trips FROM {clean_trips} AS t GROUP BY 1
), j AS (
    SELECT th.trips,
           CASE WHEN hw.rain_mm > 0 THEN 'wet' WHEN hw.rain_mm = 0 THEN 'dry' ELSE 'unknown' END AS rain,
           CAST(floor(hw.mean_temp / 5) * 5 AS BIGINT) AS temp_band
    FROM th LEFT JOIN hw ON th.hour = hw.hour
)
SELECT rain, temp_band, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips,
       sum(trips) / count(*) AS trips_per_hour
FROM j GROUP BY rain, temp_band
