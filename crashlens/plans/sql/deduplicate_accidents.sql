, delivered AS (
    SELECT * REPLACE (trim(location, ' ') AS location) FROM numbered_feed WHERE accident_id > 0
),
delivered_rows AS (
    SELECT accident_id, feed_file, row_no, row(*COLUMNS(* EXCLUDE (accident_id, feed_file, row_no))) AS content
    FROM delivered
),
runs AS (
    SELECT accident_id, count(*) AS parties, first(feed_file ORDER BY feed_file, row_no) AS feed_file,
           first(row_no ORDER BY feed_file, row_no) AS row_no, list(content ORDER BY feed_file, row_no) AS content
    FROM delivered_rows GROUP BY accident_id
)
SELECT CAST(min(accident_id) AS BIGINT) AS accident_id, arg_min(feed_file, accident_id) AS feed_file,
       arg_min(row_no, accident_id) AS row_no, any_value(parties) AS parties, count(*) AS deliveries
FROM runs GROUP BY content
