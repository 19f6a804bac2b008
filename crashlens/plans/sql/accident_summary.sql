SELECT CAST(count(*) AS BIGINT) AS total_accidents,
       CAST(count(*) FILTER (WHERE severity = 'A1') AS BIGINT) AS a1_accidents,
       CAST(count(*) FILTER (WHERE severity = 'A2') AS BIGINT) AS a2_accidents,
       CAST(coalesce(sum(deaths_24h), 0) AS BIGINT) AS deaths_24h,
       CAST(coalesce(sum(deaths_2_30d), 0) AS BIGINT) AS deaths_2_30d,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries
FROM accidents
