-- Silver status before March with the days of a batch from 25 February on replaced by the batch.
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
        FROM c WHERE polled_at >= TIMESTAMP '2024-02-25') WHERE rn = 1
)
SELECT * FROM target WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.dt IS NOT DISTINCT FROM target.dt)
UNION ALL
SELECT * FROM batch
