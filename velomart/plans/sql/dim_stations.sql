-- Station dimension: staging stations unchanged.
SELECT station_id, station_name, lat, lng, capacity, updated_at FROM {stg_stations} AS s
