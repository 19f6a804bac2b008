SELECT feed_file, row_no, CAST(year AS INTEGER) AS year, date FROM dated_feed
