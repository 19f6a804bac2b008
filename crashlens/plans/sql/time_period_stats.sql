SELECT time_period, n, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT time_period, CAST(count(*) AS BIGINT) AS n FROM accidents GROUP BY time_period),
     (SELECT CAST(count(*) AS BIGINT) AS t FROM accidents)
ORDER BY n DESC, time_period
