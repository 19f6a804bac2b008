, causes AS (
    SELECT cause_code, count(*) AS n, sum(is_fatal) AS fatal, sum(is_fatal) / count(*) AS p, 1.959963984540054 AS z,
           (SELECT avg(is_fatal) FROM accidents) AS overall
    FROM accidents WHERE cause_code IS NOT NULL GROUP BY cause_code
),
bounds AS (
    SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS low,
           (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS high
    FROM causes
)
SELECT cause_code, label, n, CAST(fatal AS BIGINT) AS fatal, ((20000 * fatal + n) // (2 * n)) / 100 AS fatal_pct,
       round(100 * low, 2) AS ci_low, round(100 * high, 2) AS ci_high,
       CASE WHEN low > overall THEN 'higher' WHEN high < overall THEN 'lower' ELSE 'unclear' END AS compared
FROM bounds LEFT JOIN cause_codes ON code = cause_code
