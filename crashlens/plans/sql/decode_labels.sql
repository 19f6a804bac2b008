SELECT feed_file, row_no, CAST(gender_code AS INTEGER) AS gender_code,
       CASE CAST(gender_code AS INTEGER) WHEN 1 THEN 'male' WHEN 2 THEN 'female' WHEN 3 THEN 'non-person'
            WHEN 4 THEN 'untraced' WHEN 5 THEN 'other' END AS gender_label,
       weekday,
       CASE weekday WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday' WHEN 3 THEN 'Thursday'
                    WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' END AS weekday_name
FROM dated_feed
