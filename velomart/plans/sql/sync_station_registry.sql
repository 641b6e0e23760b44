-- Registry after upserting each region's newest valid document, stamped with the newest feed time.
WITH fed AS (
    SELECT * FROM (
        SELECT s.station_id AS station_id, s.name AS name, s.lat AS lat, s.lon AS lon, s.capacity AS capacity,
               row_number() OVER (PARTITION BY s.station_id
                                  ORDER BY last_updated DESC NULLS LAST, file_name DESC) AS rn
        FROM (SELECT file_name, last_updated, unnest(data.stations) AS s
              FROM {_newest_valid_station_documents} AS d))
    WHERE rn = 1
), run AS (SELECT make_timestamp(max(last_updated) * 1000000) AS run_at FROM station_feed)
SELECT station_id, name, lat, lon, capacity, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM station_registry AS r
WHERE NOT EXISTS (SELECT 1 FROM fed WHERE fed.station_id = r.station_id)
UNION ALL
SELECT station_id, name, lat, lon, capacity, (SELECT run_at FROM run) FROM fed
