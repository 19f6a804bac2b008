, people AS (
    SELECT vehicle_category, injury_code,
           CASE WHEN age < 18 THEN 'under 18' WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45'
                WHEN age <= 60 THEN '46-60' WHEN age > 60 THEN 'over 60' END AS age_group
    FROM parties
),
counted AS (
    SELECT vehicle_category, age_group, count(*) AS parties, count(*) FILTER (injury_code = 1) AS died_24h,
           count(*) FILTER (injury_code = 2) AS died_2_30d, count(*) FILTER (injury_code = 3) AS injured,
           count(*) FILTER (injury_code = 4) AS unhurt,
           count(*) FILTER (injury_code IS NULL OR injury_code NOT IN (1, 2, 3, 4)) AS unknown
    FROM people GROUP BY vehicle_category, age_group
)
SELECT *, ((20000 * (died_24h + died_2_30d) + died_24h + died_2_30d + injured)
           // nullif(2 * (died_24h + died_2_30d + injured), 0)) / 100 AS killed_pct
FROM counted
