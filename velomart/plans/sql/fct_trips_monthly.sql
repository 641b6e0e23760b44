-- Monthly trip mart over silver trips: count, half-up rounded mean minutes, rider split.
SELECT start_station_name,
       CAST(year(started_at) AS BIGINT) AS trip_year,
       CAST(month(started_at) AS BIGINT) AS trip_month,
       CAST(count(ride_id) AS BIGINT) AS total_trips,
       CASE WHEN count(duration_sec) > 0 THEN
           floor((10 * sum(duration_sec) + 3 * count(duration_sec)) / (6e0 * count(duration_sec))) / 1e2
       END AS avg_duration_minutes,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_trips,
       CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual_trips
FROM {stg_trips} AS trips
GROUP BY 1, 2, 3
