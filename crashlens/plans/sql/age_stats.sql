SELECT age_group, n, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT CASE WHEN age < 18 THEN 'under 18' WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45'
                  WHEN age <= 60 THEN '46-60' ELSE 'over 60' END AS age_group,
             min(age) AS first_age, CAST(count(*) AS BIGINT) AS n
      FROM parties WHERE age IS NOT NULL GROUP BY 1),
     (SELECT CAST(count(*) AS BIGINT) AS t FROM parties)
ORDER BY first_age
