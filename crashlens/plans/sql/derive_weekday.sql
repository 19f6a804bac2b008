SELECT feed_file, row_no, weekday, CASE WHEN weekday >= 5 THEN 1 ELSE 0 END AS is_weekend FROM dated_feed
