-- Capacity changes per station between successive documents listing it.
WITH elems AS (
    SELECT file_name, make_timestamp(last_updated * 1000000) AS last_updated,
           unnest(data.stations) AS s, unnest(range(len(data.stations))) AS pos
    FROM station_feed
), firsts AS (
    SELECT * FROM (
        SELECT file_name, last_updated, s.station_id AS station_id, s.capacity AS capacity,
               row_number() OVER (PARTITION BY file_name, s.station_id ORDER BY pos) AS rn
        FROM elems WHERE s.station_id IS NOT NULL)
    WHERE rn = 1
), marked AS (
    SELECT station_id, last_updated, capacity,
           lag(capacity) OVER w AS old_capacity, lag(file_name) OVER w AS prev_file
    FROM firsts
    WINDOW w AS (PARTITION BY station_id ORDER BY last_updated NULLS FIRST, file_name NULLS FIRST)
)
SELECT station_id, last_updated AS changed_at, old_capacity, capacity AS new_capacity
FROM marked
WHERE prev_file IS NOT NULL AND capacity IS DISTINCT FROM old_capacity
