-- Landed monthly archives whose month has no CSV member in bronze.
SELECT path, regexp_extract(path, '^landing/trips/([0-9]{6})-tripdata\.zip$', 1) AS month, size_bytes
FROM landed_files AS a
WHERE regexp_full_match(path, 'landing/trips/[0-9]{6}-tripdata\.zip')
  AND NOT EXISTS (
      SELECT 1 FROM landed_files AS b
      WHERE regexp_full_match(b.path, 'bronze/trips/[0-9]{6}-tripdata_[0-9]+\.csv')
        AND substr(b.path, 14, 6) = regexp_extract(a.path, '^landing/trips/([0-9]{6})-tripdata\.zip$', 1))
