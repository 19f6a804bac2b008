SELECT gender_code,
       CASE gender_code WHEN 1 THEN 'male' WHEN 2 THEN 'female' WHEN 3 THEN 'non-person'
            WHEN 4 THEN 'untraced' WHEN 5 THEN 'other' END AS label,
       n, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT gender_code, CAST(count(*) AS BIGINT) AS n FROM parties GROUP BY gender_code),
     (SELECT CAST(count(*) AS BIGINT) AS t FROM parties)
WHERE gender_code IS NOT NULL
ORDER BY n DESC, gender_code
