SELECT feed_file, row_no, hour,
       CASE WHEN hour BETWEEN 0 AND 5 THEN 'early morning (00:00-05:59)'
            WHEN hour BETWEEN 6 AND 11 THEN 'morning (06:00-11:59)'
            WHEN hour BETWEEN 12 AND 17 THEN 'afternoon (12:00-17:59)'
            ELSE 'night (18:00-23:59)' END AS time_period
FROM party_feed
