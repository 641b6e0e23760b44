-- Station-change rows that cannot be typed, with the first failing column.
SELECT station_id, name, lat, lon, capacity, updated_at, file_name, reason
FROM {_station_change_checks} AS c
WHERE reason IS NOT NULL
