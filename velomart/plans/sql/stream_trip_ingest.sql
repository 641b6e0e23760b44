-- Silver trips after streaming the landed rows file by file: per ride, the cleaner's choice among
-- the surviving copies of the earliest source file holding one.
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, duration_sec, dt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY source_file NULLS LAST, rideable_type NULLS LAST, started_at NULLS LAST,
                 ended_at NULLS LAST, start_station_name NULLS LAST, start_station_id NULLS LAST,
                 end_station_name NULLS LAST, end_station_id NULLS LAST,
                 start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST, end_lng NULLS LAST,
                 member_casual NULLS LAST, duration_sec NULLS LAST, dt NULLS LAST) AS rn
    FROM {_typed_trips} AS t
    WHERE coalesce(start_station_id, '') <> '' AND coalesce(end_station_id, '') <> ''
      AND duration_sec > 0)
WHERE rn = 1
