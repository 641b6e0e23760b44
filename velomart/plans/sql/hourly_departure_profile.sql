-- Mean departures per start station, weekday (1 = Monday) and hour.
WITH t AS (SELECT * FROM {clean_trips} AS c),
dep AS (
    SELECT start_station_id, CAST(isodow(started_at) AS INTEGER) AS weekday,
           CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS departures
    FROM t GROUP BY 1, 2, 3
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', started_at) AS DATE) AS m FROM t
), cal AS (
    SELECT CAST(unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS DATE) AS d FROM months
), days AS (
    SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS days FROM cal GROUP BY 1
)
SELECT start_station_id, dep.weekday, hour, departures, days, departures / days AS mean_departures
FROM dep JOIN days ON dep.weekday = days.weekday
