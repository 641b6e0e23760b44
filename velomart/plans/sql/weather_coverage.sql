-- Per weather point and day: readings, observation times, colliding times, first and last time.
WITH r AS (
    SELECT latitude, longitude, TRY_CAST("current"."time" AS TIMESTAMP) AS t,
           "current".temperature_2m AS a, "current".precipitation AS b, "current".wind_speed_10m AS c
    FROM weather_current
), v AS (
    SELECT latitude, longitude, t, count(*) AS n FROM r WHERE t IS NOT NULL
    GROUP BY latitude, longitude, t, a, b, c
), per_time AS (
    SELECT latitude, longitude, t, sum(n) AS n, count(*) AS variants FROM v GROUP BY 1, 2, 3
)
SELECT latitude, longitude, CAST(t AS DATE) AS day, CAST(sum(n) AS BIGINT) AS readings,
       count(*) AS slots, count(*) FILTER (WHERE variants >= 2) AS conflicting,
       min(t) AS first_time, max(t) AS last_time
FROM per_time GROUP BY 1, 2, 3
