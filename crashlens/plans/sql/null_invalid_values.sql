SELECT feed_file, row_no,
       CASE WHEN age >= 0 THEN CAST(age AS INTEGER) END AS age,
       CASE WHEN speed_limit <= 110 THEN CAST(speed_limit AS INTEGER) END AS speed_limit
FROM party_feed
