-- Each region's newest station document, when it lists no repeated or NULL id and no NULL name.
SELECT n.*
FROM {_newest_station_documents} AS n
WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(n.data.stations) AS s) AS e
                  WHERE e.s.name IS NULL OR e.s.station_id IS NULL)
  AND (SELECT count(*) FROM (SELECT unnest(n.data.stations) AS s) AS e)
      = (SELECT count(DISTINCT e.s.station_id) FROM (SELECT unnest(n.data.stations) AS s) AS e)
