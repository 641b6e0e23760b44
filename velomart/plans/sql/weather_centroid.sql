-- Mean coordinates of located registry stations, or the fallback pair when either mean is NULL.
WITH m AS (SELECT avg(lat) AS lat, avg(lon) AS lon FROM station_registry WHERE lat IS NOT NULL)
SELECT CASE WHEN lat IS NULL OR lon IS NULL THEN 40.7128 ELSE lat END AS lat,
       CASE WHEN lat IS NULL OR lon IS NULL THEN -74.0060 ELSE lon END AS lon
FROM m
