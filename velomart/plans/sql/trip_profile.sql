-- Raw trip rows, non-positive exact durations, missing start and end ids.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(TRY_CAST(regexp_extract(ended_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP))
                               - epoch_us(TRY_CAST(regexp_extract(started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP))) / 1e6 <= 0) AS non_positive_duration,
       count(*) FILTER (WHERE start_station_id IS NULL OR start_station_id = '') AS missing_start_id,
       count(*) FILTER (WHERE end_station_id IS NULL OR end_station_id = '') AS missing_end_id
FROM trip_records
