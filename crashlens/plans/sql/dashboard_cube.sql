SELECT month, district, time_period, severity, category AS vehicle_category, hour, weekday_name,
       count(*) AS n, CAST(sum(is_fatal) AS BIGINT) AS fatal_accidents,
       CAST(coalesce(sum(deaths_24h), 0) + coalesce(sum(deaths_2_30d), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries
FROM accidents LEFT JOIN vehicle_codes ON first_vehicle_code = code
GROUP BY ALL
