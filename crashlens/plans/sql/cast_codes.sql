SELECT feed_file, row_no,
       CAST(gender_code AS INTEGER) AS gender_code, CAST(injury_code AS INTEGER) AS injury_code,
       CAST(cause_code_individual AS INTEGER) AS cause_code_individual,
       CAST(cause_code_main AS INTEGER) AS cause_code_main, CAST(drinking_code AS INTEGER) AS drinking_code,
       CAST(license_code AS INTEGER) AS license_code, CAST(hit_and_run_code AS INTEGER) AS hit_and_run_code,
       CAST(speed_limit AS INTEGER) AS speed_limit, CAST(age AS INTEGER) AS age
FROM party_feed
