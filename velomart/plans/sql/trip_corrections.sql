-- Rides landed with differing content.
WITH versions AS (
    SELECT ride_id, count(*) AS copies, min(source_file) AS lo, max(source_file) AS hi
    FROM trip_records
    GROUP BY ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
), months AS (
    SELECT ride_id, count(DISTINCT substr(source_file, 1, 6)) AS months FROM trip_records GROUP BY ride_id
)
SELECT v.ride_id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS copies,
       min(lo) AS first_source, max(hi) AS last_source, any_value(m.months) AS months
FROM versions AS v JOIN months AS m ON v.ride_id = m.ride_id
GROUP BY v.ride_id
HAVING count(*) >= 2
