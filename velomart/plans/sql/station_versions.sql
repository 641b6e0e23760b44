-- Every distinct version of each station with its validity interval.
WITH typed AS (
    SELECT station_id, name, lat_value AS lat, lon_value AS lon, capacity_value AS capacity,
           updated_at_value AS updated_at
    FROM {_station_change_checks} AS c
    WHERE reason IS NULL AND updated_at_value IS NOT NULL
), versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, updated_at
                                     ORDER BY name NULLS LAST, lat NULLS LAST, lon NULLS LAST,
                                              capacity NULLS LAST) AS rn
        FROM typed) WHERE rn = 1
)
SELECT station_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) AS valid_to,
       name, lat, lon, capacity,
       lead(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
