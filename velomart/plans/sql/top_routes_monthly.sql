-- The ten busiest routes of each month.
SELECT trip_year, trip_month, CAST(rank AS INTEGER) AS rank, start_station_id, end_station_id, trips
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_year, trip_month
                                 ORDER BY trips DESC, start_station_id, end_station_id) AS rank
    FROM {od_flows_monthly} AS f)
WHERE rank <= 10
