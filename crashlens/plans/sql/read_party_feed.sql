SELECT feed_file, row_no, roc_year, month, day, hour, minute, severity_code, district, location,
       deaths_24h, deaths_2_30d, injuries, weather_code, speed_limit, lon, lat, party_seq, vehicle_code,
       gender_code, age, injury_code, cause_code_individual, cause_code_main, drinking_code, license_code,
       hit_and_run_code
FROM party_feed
