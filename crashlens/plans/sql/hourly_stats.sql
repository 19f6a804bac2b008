SELECT hour, n, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT hour, CAST(count(*) AS BIGINT) AS n FROM accidents GROUP BY hour),
     (SELECT CAST(count(*) AS BIGINT) AS t FROM accidents)
ORDER BY hour NULLS FIRST
