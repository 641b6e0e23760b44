-- Trip station names used with several ids, and ids used with several names.
WITH pairs AS (
    SELECT start_station_id AS id, start_station_name AS name FROM trip_records
    UNION ALL SELECT end_station_id, end_station_name FROM trip_records
), counted AS (
    SELECT id, name, count(*) AS n FROM pairs WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
)
SELECT 'name_with_ids' AS kind, name AS value, count(*) AS variants, CAST(sum(n) AS BIGINT) AS uses
FROM counted GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'id_with_names', id, count(*), CAST(sum(n) AS BIGINT) FROM counted GROUP BY id HAVING count(*) >= 2
