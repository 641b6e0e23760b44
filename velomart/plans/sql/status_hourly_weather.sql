-- Each status row with the hourly reading of its snapshot hour at its station's nearest hourly point.
WITH s AS (SELECT station_id, last_updated, num_bikes_available FROM {clean_status} AS c),
r AS (
    SELECT latitude, longitude, hour, temperature, precipitation, wind_speed FROM (
        SELECT latitude, longitude, date_trunc('hour', observation_time) AS hour, temperature, precipitation,
               wind_speed,
               row_number() OVER (PARTITION BY latitude, longitude, date_trunc('hour', observation_time)
                                  ORDER BY temperature NULLS LAST, precipitation NULLS LAST,
                                           wind_speed NULLS LAST) AS rn
        FROM {flatten_hourly_weather} AS f WHERE observation_time IS NOT NULL)
    WHERE rn = 1
),
pts AS (SELECT DISTINCT latitude, longitude FROM r),
best AS (
    SELECT station_id, plat, plon FROM (
        SELECT g.station_id, p.latitude AS plat, p.longitude AS plon,
               row_number() OVER (PARTITION BY g.station_id
                                  ORDER BY (p.latitude - g.lat) ** 2 + (p.longitude - g.lon) ** 2,
                                           p.latitude, p.longitude) AS rn
        FROM station_registry AS g JOIN pts AS p
          ON abs(p.latitude - g.lat) <= 0.1 AND abs(p.longitude - g.lon) <= 0.1)
    WHERE rn = 1
)
SELECT s.station_id, s.last_updated, s.num_bikes_available, r.latitude AS weather_lat, r.longitude AS weather_lng,
       r.hour AS weather_hour, r.temperature, r.precipitation, r.wind_speed
FROM s LEFT JOIN best AS b ON s.station_id = b.station_id
LEFT JOIN r ON r.latitude = b.plat AND r.longitude = b.plon AND r.hour = date_trunc('hour', s.last_updated)
