-- Each station's latest status row; ties by the least bikes, docks and report time.
SELECT station_id, last_updated, num_bikes_available, num_docks_available, last_reported
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
                                 ORDER BY last_updated DESC NULLS LAST, num_bikes_available NULLS LAST,
                                          num_docks_available NULLS LAST, last_reported NULLS LAST) AS rn
    FROM {clean_status} AS s)
WHERE rn = 1
