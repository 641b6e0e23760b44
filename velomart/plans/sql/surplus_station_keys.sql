-- Rows beyond the first per station_id in the station export and in all status reports.
WITH reports AS (SELECT unnest(data.stations).station_id AS station_id FROM status_polls)
SELECT 'station_changes' AS source, count(*) AS rows,
       count(DISTINCT station_id) + max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - count(DISTINCT station_id) - max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS surplus
FROM station_changes
UNION ALL
SELECT 'status_reports', count(*),
       count(DISTINCT station_id) + max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT station_id) - max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END)
FROM reports
