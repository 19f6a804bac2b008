SELECT month, n, deaths, injuries, deaths + injuries AS casualties,
       CAST((200 * (deaths + injuries) + n) // (2 * n) AS DOUBLE) / 100 AS casualties_per_accident
FROM (SELECT month, CAST(count(*) AS BIGINT) AS n,
             CAST(coalesce(sum(deaths_24h), 0) AS BIGINT) AS deaths,
             CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries
      FROM accidents GROUP BY month)
ORDER BY month NULLS FIRST
