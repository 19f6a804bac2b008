SELECT feed_file, row_no,
       CASE WHEN weather_code = 6 THEN 1 ELSE 0 END AS is_rain,
       CASE severity_code WHEN 1 THEN 'A1' WHEN 2 THEN 'A2' END AS severity,
       CASE WHEN deaths_24h + deaths_2_30d > 0 THEN 1 ELSE 0 END AS is_fatal
FROM party_feed
