SELECT g.cause_code, c.label, g.n,
       CAST((20000 * g.n + t) // (2 * t) AS DOUBLE) / 100 AS pct,
       CAST((20000 * CAST(sum(g.n) OVER (ORDER BY g.n DESC, g.cause_code
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) + t)
            // (2 * t) AS DOUBLE) / 100 AS cum_pct
FROM (SELECT cause_code, CAST(count(*) AS BIGINT) AS n, (SELECT CAST(count(*) AS BIGINT) FROM accidents) AS t
      FROM accidents WHERE cause_code IS NOT NULL GROUP BY cause_code ORDER BY n DESC, cause_code LIMIT 15) g
LEFT JOIN cause_codes c ON c.code = g.cause_code
ORDER BY g.n DESC, g.cause_code
