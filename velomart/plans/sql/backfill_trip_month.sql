-- Silver trips cleaned from every CSV member of April 2024.
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, member_casual, duration_sec, dt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY rideable_type NULLS LAST, started_at NULLS LAST, ended_at NULLS LAST,
                 start_station_name NULLS LAST, start_station_id NULLS LAST,
                 end_station_name NULLS LAST, end_station_id NULLS LAST,
                 start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST, end_lng NULLS LAST,
                 member_casual NULLS LAST, duration_sec NULLS LAST, dt NULLS LAST) AS rn
    FROM {_typed_trips} AS t
    WHERE starts_with(source_file, '202404-tripdata_')
      AND coalesce(start_station_id, '') <> '' AND coalesce(end_station_id, '') <> ''
      AND duration_sec > 0)
WHERE rn = 1
