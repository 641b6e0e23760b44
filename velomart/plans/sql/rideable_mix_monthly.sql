-- Trips and total minutes per start month, bike type and rider type.
SELECT CAST(year(started_at) AS INTEGER) AS trip_year, CAST(month(started_at) AS INTEGER) AS trip_month,
       rideable_type, member_casual, count(*) AS trips, sum(duration_sec) / 60e0 AS total_minutes
FROM {clean_trips} AS t
GROUP BY 1, 2, 3, 4
