-- Per station-information document: size, repeated ids, NULL names and ids, validity.
WITH docs AS (SELECT file_name, region_id, data.stations AS st FROM station_feed),
elems AS (SELECT file_name, unnest(st) AS s FROM docs),
rep AS (
    SELECT file_name, count(*) AS repeated_ids
    FROM (SELECT file_name, s.station_id FROM elems GROUP BY file_name, s.station_id HAVING count(*) > 1)
    GROUP BY file_name
), nn AS (
    SELECT file_name, count(*) FILTER (WHERE s.name IS NULL) AS null_names,
           count(*) FILTER (WHERE s.station_id IS NULL) AS null_ids
    FROM elems GROUP BY file_name
)
SELECT d.file_name, d.region_id, CAST(coalesce(len(d.st), 0) AS BIGINT) AS stations,
       CAST(coalesce(rep.repeated_ids, 0) AS BIGINT) AS repeated_ids,
       CAST(coalesce(nn.null_names, 0) AS BIGINT) AS null_names,
       CAST(coalesce(nn.null_ids, 0) AS BIGINT) AS null_ids,
       coalesce(rep.repeated_ids, 0) = 0 AND coalesce(nn.null_names, 0) = 0
         AND coalesce(nn.null_ids, 0) = 0 AS valid
FROM docs AS d LEFT JOIN rep ON d.file_name = rep.file_name LEFT JOIN nn ON d.file_name = nn.file_name
