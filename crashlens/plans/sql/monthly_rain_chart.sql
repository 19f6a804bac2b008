, monthly AS (
    SELECT month, CAST(count(*) AS BIGINT) AS n, CAST(sum(is_rain) AS BIGINT) AS rain_n
    FROM accidents GROUP BY month
),
peak AS (SELECT month FROM monthly ORDER BY rain_n DESC, month NULLS FIRST LIMIT 1)
SELECT m.month, m.n, m.rain_n, CAST((20000 * m.rain_n + m.n) // (2 * m.n) AS DOUBLE) / 100 AS rain_pct,
       CASE WHEN m.month IS NOT DISTINCT FROM (SELECT month FROM peak) THEN 1 ELSE 0 END AS is_peak
FROM monthly m
ORDER BY m.month NULLS FIRST
