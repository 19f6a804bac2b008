SELECT feed_file, row_no, vehicle_code,
       CASE WHEN length(vehicle_code) >= 2 THEN
           CASE substr(vehicle_code, 1, 2)
               WHEN 'A0' THEN 'bus' WHEN 'A1' THEN 'heavy truck' WHEN 'A2' THEN 'trailer'
               WHEN 'A3' THEN 'trailer' WHEN 'A4' THEN 'tractor' WHEN 'B0' THEN 'car'
               WHEN 'B1' THEN 'light truck' WHEN 'C0' THEN 'motorcycle' WHEN 'D0' THEN 'military'
               WHEN 'E0' THEN 'special' WHEN 'F0' THEN 'slow vehicle' WHEN 'H0' THEN 'person'
               ELSE 'other vehicle' END
       END AS vehicle_category
FROM party_feed
