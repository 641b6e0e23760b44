-- One row per listed station with its document's file, region and feed time.
WITH elements AS (
    SELECT file_name, region_id, last_updated, unnest(data.stations) AS s FROM station_feed
)
SELECT file_name, region_id, make_timestamp(last_updated * 1000000) AS last_updated,
       s.station_id AS station_id, s.name AS name, s.lat AS lat, s.lon AS lon, s.capacity AS capacity
FROM elements
