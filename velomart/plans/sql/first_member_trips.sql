-- Per archive month: the first CSV member, its rows, and rows of the other members.
WITH per_file AS (
    SELECT source_file, substr(source_file, 1, 6) AS month, count(*) AS rows,
           TRY_CAST(regexp_extract(source_file, '^([0-9]{6})-tripdata_([0-9]+)\.csv$', 2) AS BIGINT) AS member
    FROM trip_records GROUP BY source_file
), firsts AS (
    SELECT month, arg_min(source_file, (member, source_file)) AS first_member,
           arg_min(rows, (member, source_file)) AS first_rows
    FROM per_file WHERE member IS NOT NULL GROUP BY month
), totals AS (SELECT month, sum(rows) AS total FROM per_file GROUP BY month)
SELECT t.month, f.first_member, CAST(coalesce(f.first_rows, 0) AS BIGINT) AS rows,
       CAST(t.total - coalesce(f.first_rows, 0) AS BIGINT) AS skipped_rows
FROM totals AS t LEFT JOIN firsts AS f ON t.month = f.month
