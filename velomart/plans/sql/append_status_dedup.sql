-- Silver status before March plus the batch from 20 February on, adding only keys not yet stored.
WITH c AS (SELECT * FROM {_status_candidates} AS s),
target AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT station_id, num_bikes_available, num_docks_available, last_reported, last_updated, dt,
               row_number() OVER (PARTITION BY station_id, last_updated
                                  ORDER BY num_bikes_available NULLS LAST, num_docks_available NULLS LAST,
                                           last_reported NULLS LAST, dt NULLS LAST) AS rn
        FROM c WHERE polled_at < TIMESTAMP '2024-03-01') WHERE rn = 1
), batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT station_id, num_bikes_available, num_docks_available, last_reported, last_updated, dt,
               row_number() OVER (PARTITION BY station_id, last_updated
                                  ORDER BY num_bikes_available NULLS LAST, num_docks_available NULLS LAST,
                                           last_reported NULLS LAST, dt NULLS LAST) AS rn
        FROM c WHERE polled_at >= TIMESTAMP '2024-02-20') WHERE rn = 1
)
SELECT * FROM target
UNION ALL
SELECT * FROM batch
WHERE NOT EXISTS (SELECT 1 FROM target AS t WHERE t.station_id IS NOT DISTINCT FROM batch.station_id
                                              AND t.last_updated IS NOT DISTINCT FROM batch.last_updated)
