-- Landed feed snapshots with feed, region and UTC poll time from the file name.
WITH p AS (
    SELECT path, size_bytes, modified_at,
           regexp_extract(path, '^bronze/([^/]+)/(status|weather|weather_hourly|station_information)_([^_/]+)_([0-9]{8}_[0-9]{6})\.json$',
                          ['folder', 'feed', 'region_id', 'stamp']) AS m
    FROM landed_files
    WHERE regexp_full_match(path, 'bronze/([^/]+)/(status|weather|weather_hourly|station_information)_([^_/]+)_([0-9]{8}_[0-9]{6})\.json')
)
SELECT path, m.feed AS feed, m.region_id AS region_id,
       try_strptime(m.stamp, '%Y%m%d_%H%M%S') AS polled_at, size_bytes, modified_at AT TIME ZONE 'UTC' AS modified_at
FROM p
WHERE m.folder = m.feed AND strftime(try_strptime(m.stamp, '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S') = m.stamp
