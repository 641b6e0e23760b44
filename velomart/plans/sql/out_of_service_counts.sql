-- Per status document (copies once): reports, reports with a flag at 0, reports with an unknown flag.
WITH docs AS (SELECT DISTINCT file_name, region_id, last_updated, data FROM status_polls),
elems AS (
    SELECT file_name,
           CASE WHEN lower(trim(s.is_installed)) IN ('1', 'true') THEN 1
                WHEN lower(trim(s.is_installed)) IN ('0', 'false') THEN 0 END AS installed,
           CASE WHEN lower(trim(s.is_renting)) IN ('1', 'true') THEN 1
                WHEN lower(trim(s.is_renting)) IN ('0', 'false') THEN 0 END AS renting
    FROM (SELECT file_name, unnest(data.stations) AS s FROM docs)
), counts AS (
    SELECT file_name, count(*) FILTER (WHERE installed = 0 OR renting = 0) AS out_of_service,
           count(*) FILTER (WHERE installed IS NULL OR renting IS NULL) AS unknown_flags
    FROM elems GROUP BY file_name
)
SELECT d.file_name, d.region_id, make_timestamp(d.last_updated * 1000000) AS snapshot_time,
       CAST(coalesce(len(d.data.stations), 0) AS BIGINT) AS reports,
       CAST(coalesce(c.out_of_service, 0) AS BIGINT) AS out_of_service,
       CAST(coalesce(c.unknown_flags, 0) AS BIGINT) AS unknown_flags
FROM docs AS d LEFT JOIN counts AS c ON d.file_name = c.file_name
