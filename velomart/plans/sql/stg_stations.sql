-- Staging stations: silver stations with published column names.
SELECT station_id, name AS station_name, lat, lon AS lng, capacity, updated_at FROM {clean_stations} AS s
