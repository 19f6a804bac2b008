SELECT month, rain_n, CAST((20000 * rain_n + n) // (2 * n) AS DOUBLE) / 100 AS rain_pct
FROM (SELECT month, CAST(count(*) AS BIGINT) AS n, CAST(sum(is_rain) AS BIGINT) AS rain_n
      FROM accidents GROUP BY month)
ORDER BY rain_n DESC, month NULLS FIRST
LIMIT 1
