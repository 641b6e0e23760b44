-- In-service status reports with a real report time, with their document's poll time, before dedup.
WITH elements AS (
    SELECT last_updated AS doc_time, file_name, unnest(data.stations) AS s FROM status_polls
), flagged AS (
    SELECT s.station_id AS station_id,
           CAST(s.num_bikes_available AS INTEGER) AS num_bikes_available,
           CAST(s.num_docks_available AS INTEGER) AS num_docks_available,
           CASE WHEN lower(trim(s.is_installed)) IN ('1', 'true') THEN 1
                WHEN lower(trim(s.is_installed)) IN ('0', 'false') THEN 0 END AS installed,
           CASE WHEN lower(trim(s.is_renting)) IN ('1', 'true') THEN 1
                WHEN lower(trim(s.is_renting)) IN ('0', 'false') THEN 0 END AS renting,
           s.last_reported AS reported_epoch, doc_time, file_name
    FROM elements
)
SELECT station_id, num_bikes_available, num_docks_available,
       make_timestamp(reported_epoch * 1000000) AS last_reported,
       make_timestamp(doc_time * 1000000) AS last_updated,
       CAST(make_timestamp(doc_time * 1000000) AS DATE) AS dt,
       try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') AS polled_at
FROM flagged
WHERE installed = 1 AND renting = 1 AND reported_epoch > 86400
