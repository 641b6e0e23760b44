-- Staging status: silver status without the snapshot time.
SELECT station_id, num_bikes_available, num_docks_available, last_reported, dt FROM {clean_status} AS s
