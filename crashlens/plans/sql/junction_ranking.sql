, named AS (
    SELECT *, regexp_extract(regexp_replace(trim(location, ' '), ' *（[^（）]*）$', ''), '^([^與]+)與([^與]+)口$', ['a', 'b']) AS road
    FROM accidents
),
junctions AS (
    SELECT least(road.a, road.b) AS road_a, greatest(road.a, road.b) AS road_b, count(*) AS accidents,
           CAST(coalesce(sum(deaths_24h), 0) + coalesce(sum(deaths_2_30d), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries
    FROM named WHERE road.a <> '' GROUP BY 1, 2
)
SELECT *, rank() OVER (ORDER BY accidents DESC) AS rank FROM junctions
