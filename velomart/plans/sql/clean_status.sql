-- Silver status: in-service reports with a real report time, least copy per (station_id, last_updated).
SELECT station_id, num_bikes_available, num_docks_available, last_reported, last_updated, dt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, last_updated
        ORDER BY num_bikes_available NULLS LAST, num_docks_available NULLS LAST,
                 last_reported NULLS LAST, dt NULLS LAST) AS rn
    FROM {_status_candidates} AS c)
WHERE rn = 1
