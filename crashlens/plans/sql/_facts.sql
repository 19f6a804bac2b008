-- Facts and dimensions built the direct way: accident ids from one running
-- count over the whole feed in (feed_file, row_no) order.
WITH numbered_feed AS (
    SELECT *,
           SUM(CASE WHEN party_seq = 1 THEN 1 ELSE 0 END)
               OVER (ORDER BY feed_file, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS accident_id
    FROM party_feed
),
dated_feed AS (
    SELECT *,
           roc_year + 1911 AS year,
           make_date(roc_year + 1911, month, day) AS date,
           CAST(isodow(make_date(roc_year + 1911, month, day)) - 1 AS INTEGER) AS weekday
    FROM numbered_feed
),
accidents AS (
    SELECT CAST(accident_id AS BIGINT) AS accident_id,
           CAST(year AS INTEGER) AS year, month, day, hour, minute, weekday,
           CASE WHEN hour BETWEEN 0 AND 5 THEN 'early morning (00:00-05:59)'
                WHEN hour BETWEEN 6 AND 11 THEN 'morning (06:00-11:59)'
                WHEN hour BETWEEN 12 AND 17 THEN 'afternoon (12:00-17:59)'
                ELSE 'night (18:00-23:59)' END AS time_period,
           district, location, deaths_24h, deaths_2_30d, injuries, weather_code,
           CASE WHEN weather_code = 6 THEN 1 ELSE 0 END AS is_rain,
           CASE WHEN CAST(speed_limit AS INTEGER) <= 110 THEN CAST(speed_limit AS INTEGER) END AS speed_limit,
           CAST(cause_code_individual AS INTEGER) AS cause_code,
           vehicle_code AS first_vehicle_code,
           lon, lat,
           CASE severity_code WHEN 1 THEN 'A1' WHEN 2 THEN 'A2' END AS severity,
           date,
           CASE weekday WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday' WHEN 3 THEN 'Thursday'
                        WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' END AS weekday_name,
           CASE WHEN deaths_24h + deaths_2_30d > 0 THEN 1 ELSE 0 END AS is_fatal
    FROM dated_feed
    WHERE party_seq = 1
),
parties AS (
    SELECT CAST(accident_id AS BIGINT) AS accident_id,
           party_seq,
           vehicle_code,
           CASE WHEN length(vehicle_code) >= 2 THEN
               CASE substr(vehicle_code, 1, 2)
                   WHEN 'A0' THEN 'bus' WHEN 'A1' THEN 'heavy truck' WHEN 'A2' THEN 'trailer'
                   WHEN 'A3' THEN 'trailer' WHEN 'A4' THEN 'tractor' WHEN 'B0' THEN 'car'
                   WHEN 'B1' THEN 'light truck' WHEN 'C0' THEN 'motorcycle' WHEN 'D0' THEN 'military'
                   WHEN 'E0' THEN 'special' WHEN 'F0' THEN 'slow vehicle' WHEN 'H0' THEN 'person'
                   ELSE 'other vehicle' END
           END AS vehicle_category,
           CAST(gender_code AS INTEGER) AS gender_code,
           CASE WHEN age >= 0 THEN CAST(age AS INTEGER) END AS age,
           CAST(injury_code AS INTEGER) AS injury_code,
           CAST(cause_code_individual AS INTEGER) AS cause_code_individual,
           CAST(cause_code_main AS INTEGER) AS cause_code_main,
           CAST(drinking_code AS INTEGER) AS drinking_code,
           CAST(license_code AS INTEGER) AS license_code,
           CAST(hit_and_run_code AS INTEGER) AS hit_and_run_code
    FROM numbered_feed
),
cause_codes AS (
    SELECT CAST(code AS INTEGER) AS code, label FROM cause_code_list
),
vehicle_codes AS (
    SELECT code, label,
           CASE WHEN length(code) >= 2 THEN
               CASE substr(code, 1, 2)
                   WHEN 'A0' THEN 'bus' WHEN 'A1' THEN 'heavy truck' WHEN 'A2' THEN 'trailer'
                   WHEN 'A3' THEN 'trailer' WHEN 'A4' THEN 'tractor' WHEN 'B0' THEN 'car'
                   WHEN 'B1' THEN 'light truck' WHEN 'C0' THEN 'motorcycle' WHEN 'D0' THEN 'military'
                   WHEN 'E0' THEN 'special' WHEN 'F0' THEN 'slow vehicle' WHEN 'H0' THEN 'person'
                   ELSE 'other vehicle' END
           END AS category
    FROM vehicle_code_list
),
model_rows AS (
    SELECT a.accident_id, a.is_fatal, a.is_rain, a.time_period, a.weekday, a.speed_limit,
           p.age, p.gender_code, p.vehicle_category,
           CASE p.vehicle_category
               WHEN 'motorcycle' THEN 'motorcycle' WHEN 'car' THEN 'car' WHEN 'light truck' THEN 'light truck'
               WHEN 'bus' THEN 'heavy' WHEN 'heavy truck' THEN 'heavy' WHEN 'trailer' THEN 'heavy'
               WHEN 'tractor' THEN 'heavy' WHEN 'slow vehicle' THEN 'slow vehicle'
               WHEN 'person' THEN 'other' WHEN 'special' THEN 'other' WHEN 'military' THEN 'other'
               WHEN 'other vehicle' THEN 'other' END AS vehicle_group,
           CASE WHEN a.weekday >= 5 THEN 1 ELSE 0 END AS is_weekend
    FROM accidents a
    JOIN parties p ON p.accident_id = a.accident_id AND p.party_seq = 1
)
