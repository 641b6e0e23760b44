-- Status station ids absent from the station dimension.
SELECT s.station_id, count(*) AS reports, min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM {clean_status} AS s
WHERE NOT EXISTS (SELECT 1 FROM {dim_stations} AS d WHERE d.station_id = s.station_id)
GROUP BY s.station_id
