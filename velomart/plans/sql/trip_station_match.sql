-- Each trip station id mapped to a registry id, equal or with its fraction zero-padded.
WITH ends AS (
    SELECT start_station_id AS id FROM trip_records UNION ALL SELECT end_station_id FROM trip_records
), uses AS (SELECT id, count(*) AS uses FROM ends WHERE id IS NOT NULL GROUP BY id),
cand AS (
    SELECT u.id, u.uses, r.station_id AS registry_id,
           CASE WHEN r.station_id = u.id THEN 0
                WHEN regexp_full_match(u.id, '[0-9]+\.[0-9]+') AND regexp_full_match(r.station_id, '[0-9]+\.[0-9]+')
                     AND split_part(u.id, '.', 1) = split_part(r.station_id, '.', 1)
                     AND length(split_part(u.id, '.', 2)) <= length(split_part(r.station_id, '.', 2))
                     AND rpad(split_part(u.id, '.', 2), CAST(length(split_part(r.station_id, '.', 2)) AS INTEGER), '0')
                         = split_part(r.station_id, '.', 2)
                THEN 1 END AS kind
    FROM uses AS u LEFT JOIN station_registry AS r
      ON r.station_id = u.id OR split_part(r.station_id, '.', 1) = split_part(u.id, '.', 1)
)
SELECT id AS trip_station_id, arg_min(registry_id, (kind, registry_id)) FILTER (WHERE kind IS NOT NULL) AS registry_id,
       count(*) FILTER (WHERE kind IS NOT NULL) > 0 AS matched, any_value(uses) AS uses
FROM cand GROUP BY id
