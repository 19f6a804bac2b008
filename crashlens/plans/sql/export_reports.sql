, cross_top AS (
    SELECT cause_code FROM accidents WHERE cause_code IS NOT NULL
    GROUP BY cause_code ORDER BY count(*) DESC, cause_code LIMIT 5
),
cross_kept AS (
    SELECT t.cause_code, p.vehicle_code,
           row_number() OVER (PARTITION BY t.cause_code ORDER BY count(*) DESC, p.vehicle_code) AS rnk
    FROM parties p JOIN cross_top t ON p.cause_code_individual = t.cause_code
    WHERE p.vehicle_code IS NOT NULL
    GROUP BY t.cause_code, p.vehicle_code
)
SELECT 'monthly_stats' AS report, CAST((SELECT count(*) FROM (SELECT month FROM accidents GROUP BY month)) AS BIGINT) AS rows
UNION ALL SELECT 'weather_monthly', (SELECT count(*) FROM (SELECT month FROM accidents GROUP BY month))
UNION ALL SELECT 'gender_stats', (SELECT count(DISTINCT gender_code) FROM parties)
UNION ALL SELECT 'age_stats', (SELECT count(DISTINCT CASE WHEN age < 18 THEN 1 WHEN age <= 30 THEN 2 WHEN age <= 45 THEN 3
                                                        WHEN age <= 60 THEN 4 WHEN age > 60 THEN 5 END) FROM parties)
UNION ALL SELECT 'hourly_stats', (SELECT count(*) FROM (SELECT hour FROM accidents GROUP BY hour))
UNION ALL SELECT 'time_period_stats', (SELECT count(DISTINCT time_period) FROM accidents)
UNION ALL SELECT 'vehicle_stats', (SELECT count(DISTINCT vehicle_code) FROM parties)
UNION ALL SELECT 'district_stats', (SELECT count(*) FROM (SELECT district FROM accidents GROUP BY district))
UNION ALL SELECT 'cause_stats', (SELECT least(15, count(DISTINCT cause_code)) FROM accidents)
UNION ALL SELECT 'cause_vehicle_cross', (SELECT count(*) FROM cross_kept WHERE rnk <= 5)
