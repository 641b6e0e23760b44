-- Each status row with the latest reading (at most 6 hours old) of its station's nearest weather point.
WITH s AS (SELECT station_id, last_updated, num_bikes_available FROM {clean_status} AS c),
w AS (SELECT * FROM {clean_weather} AS c),
pts AS (SELECT DISTINCT latitude, longitude FROM w),
near AS (
    SELECT r.station_id, p.latitude AS plat, p.longitude AS plon,
           row_number() OVER (PARTITION BY r.station_id
                              ORDER BY (p.latitude - r.lat) ** 2 + (p.longitude - r.lon) ** 2,
                                       p.latitude, p.longitude) AS rn
    FROM station_registry AS r JOIN pts AS p
      ON abs(p.latitude - r.lat) <= 0.1 AND abs(p.longitude - r.lon) <= 0.1
), best AS (SELECT station_id, plat, plon FROM near WHERE rn = 1),
cand AS (
    SELECT s.station_id, s.last_updated, w.latitude, w.longitude, w.observation_time, w.temperature,
           w.precipitation, w.wind_speed,
           row_number() OVER (PARTITION BY s.station_id, s.last_updated
                              ORDER BY w.observation_time DESC) AS rn
    FROM s JOIN best AS b ON s.station_id = b.station_id
    JOIN w ON w.latitude = b.plat AND w.longitude = b.plon
          AND w.observation_time <= s.last_updated
          AND w.observation_time >= s.last_updated - INTERVAL 6 HOUR
)
SELECT s.station_id, s.last_updated, s.num_bikes_available, c.latitude AS weather_lat,
       c.longitude AS weather_lng, c.observation_time, c.temperature, c.precipitation, c.wind_speed
FROM s LEFT JOIN (SELECT * FROM cand WHERE rn = 1) AS c
  ON s.station_id = c.station_id AND s.last_updated = c.last_updated
