-- Per located station and snapshot without bikes: the nearest located station with a bike in the same snapshot.
WITH reports AS (
    SELECT s.station_id, s.last_updated, s.num_bikes_available AS bikes, radians(r.lat) AS lat, radians(r.lon) AS lon
    FROM {clean_status} AS s JOIN station_registry AS r ON r.station_id = s.station_id
    WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL),
pairs AS (
    SELECT e.station_id, e.last_updated, c.station_id AS nearest_station_id,
           2 * 6371 * asin(sqrt(pow(sin((c.lat - e.lat) / 2), 2)
                                + cos(e.lat) * cos(c.lat) * pow(sin((c.lon - e.lon) / 2), 2))) AS distance_km
    FROM reports AS e LEFT JOIN reports AS c ON c.last_updated = e.last_updated AND c.bikes > 0
    WHERE e.bikes = 0)
SELECT station_id, last_updated, nearest_station_id, distance_km
FROM pairs
QUALIFY row_number() OVER (PARTITION BY station_id, last_updated ORDER BY round(distance_km, 9), nearest_station_id) = 1
