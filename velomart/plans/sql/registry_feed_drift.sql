-- Stations added to, missing from, or changed against each region's newest document.
WITH elems AS (
    SELECT file_name, last_updated, unnest(data.stations) AS s,
           unnest(range(len(data.stations))) AS pos
    FROM {_newest_station_documents} AS d
), fed AS (
    SELECT * FROM (
        SELECT s.station_id AS station_id, s.name AS name, s.lat AS lat, s.lon AS lon,
               s.capacity AS capacity,
               row_number() OVER (PARTITION BY s.station_id
                                  ORDER BY last_updated DESC NULLS LAST, file_name DESC, pos) AS rn
        FROM elems WHERE s.station_id IS NOT NULL)
    WHERE rn = 1
), j AS (
    SELECT coalesce(r.station_id, f.station_id) AS station_id,
           r.station_id IS NOT NULL AS in_r, f.station_id IS NOT NULL AS in_f,
           list_filter([CASE WHEN r.name IS DISTINCT FROM f.name THEN 'name' END,
                        CASE WHEN r.lat IS DISTINCT FROM f.lat THEN 'lat' END,
                        CASE WHEN r.lon IS DISTINCT FROM f.lon THEN 'lon' END,
                        CASE WHEN r.capacity IS DISTINCT FROM f.capacity THEN 'capacity' END],
                       lambda x: x IS NOT NULL) AS diff
    FROM station_registry AS r FULL OUTER JOIN fed AS f ON r.station_id = f.station_id
)
SELECT station_id,
       CASE WHEN NOT in_r THEN 'added' WHEN NOT in_f THEN 'missing' ELSE 'changed' END AS change,
       CASE WHEN in_r AND in_f THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j
WHERE NOT in_r OR NOT in_f OR len(diff) > 0
