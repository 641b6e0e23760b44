-- One row per station export: stations known by then, and whether its version was still the newest a week before the last.
WITH rows AS (
    SELECT station_id, reason, try_strptime(regexp_extract(file_name, '[0-9]{8}_[0-9]{6}'), '%Y%m%d_%H%M%S') AS stamp
    FROM {_station_change_checks} AS c),
exports AS (
    SELECT stamp, lead(stamp) OVER (ORDER BY stamp) AS next_stamp, max(stamp) OVER () AS last_stamp
    FROM (SELECT DISTINCT stamp FROM rows WHERE stamp IS NOT NULL))
SELECT e.stamp AS version_time, count(DISTINCT r.station_id) AS stations,
       coalesce(any_value(e.next_stamp) > any_value(e.last_stamp) - INTERVAL 7 DAY, true) AS kept
FROM exports AS e LEFT JOIN rows AS r ON r.stamp <= e.stamp AND r.reason IS NULL
GROUP BY e.stamp
