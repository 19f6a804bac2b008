SELECT district, n, deaths, injuries,
       CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct,
       CAST((20000 * CAST(sum(n) OVER (ORDER BY n DESC, district ASC NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) + t)
            // (2 * t) AS DOUBLE) / 100 AS cum_pct
FROM (SELECT district, CAST(count(*) AS BIGINT) AS n,
             CAST(coalesce(sum(deaths_24h), 0) AS BIGINT) AS deaths,
             CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries
      FROM accidents GROUP BY district),
     (SELECT CAST(count(*) AS BIGINT) AS t FROM accidents)
ORDER BY n DESC, district NULLS FIRST
