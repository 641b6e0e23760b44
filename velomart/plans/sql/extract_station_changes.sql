-- Registry rows changed after the stored stations cursor, up to the newest change.
WITH reg AS (
    SELECT station_id, name, lat, lon, capacity, updated_at AT TIME ZONE 'UTC' AS updated_at
    FROM station_registry
), hi AS (SELECT max(updated_at) AS hi FROM reg),
cur AS (
    SELECT max(last_load_time AT TIME ZONE 'UTC') AS c, count(*) AS n
    FROM load_cursors WHERE table_name = 'stations'
)
SELECT reg.* FROM reg, hi, cur
WHERE reg.updated_at <= hi.hi
  AND CASE WHEN cur.n = 0 THEN reg.updated_at IS NOT NULL ELSE reg.updated_at > cur.c END
ORDER BY updated_at
