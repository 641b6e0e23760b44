-- Per region and poll day: documents, worst lag, repeated documents, stale reports.
WITH docs AS (SELECT DISTINCT file_name, region_id, last_updated, data FROM status_polls),
stale AS (
    SELECT file_name, count(*) AS stale
    FROM (SELECT file_name, last_updated, unnest(data.stations) AS s FROM docs)
    WHERE s.last_reported > 86400 AND last_updated - s.last_reported > 3600
    GROUP BY file_name
), polled AS (
    SELECT d.file_name, d.region_id, d.last_updated, coalesce(st.stale, 0) AS stale,
           strptime(regexp_extract(d.file_name, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') AS polled_at
    FROM docs AS d LEFT JOIN stale AS st ON d.file_name = st.file_name
), marked AS (
    SELECT *, last_updated IS NOT NULL
              AND polled_at > min(polled_at) OVER (PARTITION BY region_id, last_updated) AS repeated
    FROM polled
)
SELECT region_id, CAST(polled_at AS DATE) AS day, count(*) AS documents,
       max(CAST(epoch(polled_at) AS BIGINT) - last_updated) AS max_doc_lag_sec,
       count(*) FILTER (WHERE repeated) AS repeated_docs, CAST(sum(stale) AS BIGINT) AS stale_reports
FROM marked GROUP BY 1, 2
