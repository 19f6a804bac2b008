, frame AS (
    SELECT m.is_fatal, m.is_rain, is_weekend, m.time_period, vehicle_group, m.speed_limit, cause_code,
           CASE WHEN age < 18 THEN 'under 18' WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45'
                WHEN age <= 60 THEN '46-60' WHEN age > 60 THEN 'over 60' END AS age_group
    FROM model_rows m JOIN accidents USING (accident_id)
),
choices AS (SELECT range AS c FROM range(1, 128) WHERE bit_count(range) <= 3),
chosen AS (
    SELECT c, is_fatal, CASE WHEN c & 1 > 0 THEN is_rain END AS is_rain, CASE WHEN c & 2 > 0 THEN is_weekend END AS is_weekend,
           CASE WHEN c & 4 > 0 THEN time_period END AS time_period, CASE WHEN c & 8 > 0 THEN vehicle_group END AS vehicle_group,
           CASE WHEN c & 16 > 0 THEN speed_limit END AS speed_limit, CASE WHEN c & 32 > 0 THEN age_group END AS age_group,
           CASE WHEN c & 64 > 0 THEN cause_code END AS cause_code
    FROM frame CROSS JOIN choices
    WHERE (c & 8 = 0 OR vehicle_group IS NOT NULL) AND (c & 16 = 0 OR speed_limit IS NOT NULL)
      AND (c & 32 = 0 OR age_group IS NOT NULL) AND (c & 64 = 0 OR cause_code IS NOT NULL)
),
counted AS (
    SELECT * EXCLUDE (is_fatal), count(*) AS n, CAST(sum(is_fatal) AS BIGINT) AS fatal FROM chosen GROUP BY ALL HAVING sum(is_fatal) >= 5
),
overall AS (SELECT count(*) AS all_n, sum(is_fatal) AS all_fatal FROM frame)
SELECT is_rain, is_weekend, time_period, vehicle_group, speed_limit, age_group, cause_code,
       CAST(bit_count(w.c) AS INTEGER) AS conditions, n, fatal, (fatal / n) / (all_fatal / all_n) AS lift
FROM counted w CROSS JOIN overall
WHERE fatal * all_n > all_fatal * n AND NOT EXISTS (
    SELECT 1 FROM counted p
    WHERE p.c <> w.c AND p.c & w.c = p.c AND p.fatal * w.n >= w.fatal * p.n
      AND (p.c & 1 = 0 OR p.is_rain = w.is_rain) AND (p.c & 2 = 0 OR p.is_weekend = w.is_weekend)
      AND (p.c & 4 = 0 OR p.time_period = w.time_period) AND (p.c & 8 = 0 OR p.vehicle_group = w.vehicle_group)
      AND (p.c & 16 = 0 OR p.speed_limit = w.speed_limit) AND (p.c & 32 = 0 OR p.age_group = w.age_group)
      AND (p.c & 64 = 0 OR p.cause_code = w.cause_code))
