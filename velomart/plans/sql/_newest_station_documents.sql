-- Each region's newest station-information document.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id
                                 ORDER BY last_updated DESC NULLS LAST, file_name DESC) AS doc_rank
    FROM station_feed)
WHERE doc_rank = 1
