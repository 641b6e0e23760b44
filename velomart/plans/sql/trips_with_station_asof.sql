-- Each trip with the version of its start station current at its start.
SELECT t.ride_id, t.start_station_id, t.started_at, v.valid_from AS version_from,
       v.name AS station_name, v.capacity
FROM {clean_trips} AS t
LEFT JOIN {station_versions} AS v
  ON t.start_station_id = v.station_id AND v.valid_from <= t.started_at
 AND (v.valid_to IS NULL OR v.valid_to > t.started_at)
