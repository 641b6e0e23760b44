-- Station-change rows typed, with the first failing column as reason (NULL when the row converts).
WITH parsed AS (
    SELECT *,
           TRY_CAST(trim(lat) AS DOUBLE) AS lat_value,
           TRY_CAST(trim(lon) AS DOUBLE) AS lon_value,
           TRY_CAST(trim(capacity) AS INTEGER) AS capacity_value,
           TRY_CAST(trim(updated_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_value
    FROM station_changes
)
SELECT *,
       CASE WHEN lat IS NOT NULL AND (NOT regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                      OR lat_value IS NULL) THEN 'bad_lat'
            WHEN lon IS NOT NULL AND (NOT regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                      OR lon_value IS NULL) THEN 'bad_lon'
            WHEN capacity IS NOT NULL AND (NOT regexp_full_match(trim(capacity), '[+-]?[0-9]+')
                                           OR capacity_value IS NULL) THEN 'bad_capacity'
            WHEN updated_at IS NOT NULL AND (NOT regexp_full_match(trim(updated_at),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                                             OR updated_at_value IS NULL) THEN 'bad_updated_at'
       END AS reason
FROM parsed
