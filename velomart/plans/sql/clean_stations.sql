-- Silver stations: newest valid version per station, NULL times last, ties by the least attributes.
SELECT station_id, name, lat, lon, capacity, updated_at
FROM (
    SELECT station_id, name, lat_value AS lat, lon_value AS lon, capacity_value AS capacity,
           updated_at_value AS updated_at,
           row_number() OVER (
               PARTITION BY station_id
               ORDER BY updated_at_value DESC NULLS LAST, name NULLS LAST, lat_value NULLS LAST,
                        lon_value NULLS LAST, capacity_value NULLS LAST) AS rn
    FROM {_station_change_checks} AS c
    WHERE reason IS NULL)
WHERE rn = 1
