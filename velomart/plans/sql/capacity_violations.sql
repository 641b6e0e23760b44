-- Status reports whose bikes plus docks exceed the registry capacity.
SELECT s.station_id, s.last_updated,
       CAST(s.num_bikes_available AS BIGINT) + CAST(s.num_docks_available AS BIGINT) AS occupied,
       r.capacity
FROM {clean_status} AS s JOIN station_registry AS r ON s.station_id = r.station_id
WHERE r.capacity IS NOT NULL
  AND CAST(s.num_bikes_available AS BIGINT) + CAST(s.num_docks_available AS BIGINT) > r.capacity
