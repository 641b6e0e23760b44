-- Per station: snapshots, latest fill ratio, shares of empty, full and stale snapshots.
WITH s AS (SELECT * FROM {clean_status} AS c), agg AS (
    SELECT station_id, count(*) AS snapshots, max(last_updated) AS latest_time,
           arg_max(num_bikes_available, last_updated) AS b,
           arg_max(num_docks_available, last_updated) AS d,
           count(*) FILTER (WHERE num_bikes_available = 0) / count(*) AS empty_share,
           count(*) FILTER (WHERE num_docks_available = 0) / count(*) AS full_share,
           count(*) FILTER (WHERE epoch(last_updated) - epoch(last_reported) > 3600) / count(*) AS stale_share
    FROM s GROUP BY station_id
)
SELECT agg.station_id, r.name AS station_name, snapshots, latest_time,
       CASE WHEN b + d <> 0 THEN b / (b + d) END AS latest_fill,
       empty_share, full_share, stale_share
FROM agg LEFT JOIN station_registry AS r ON agg.station_id = r.station_id
