, addresses AS (
    SELECT *, regexp_extract(regexp_replace(trim(location, ' '), ' *（[^（）]*）$', ''),
                             '^(.*[路街道段])([0-9零一二三四五六七八九]{1,6})號前?$', ['road', 'number']) AS place
    FROM accidents
),
houses AS (
    SELECT place.road AS road, CAST(translate(place.number, '零一二三四五六七八九', '0123456789') AS INTEGER) AS number,
           coalesce(deaths_24h, 0) + coalesce(deaths_2_30d, 0) AS deaths, coalesce(injuries, 0) AS injuries
    FROM addresses WHERE place.number <> ''
),
starts AS (SELECT DISTINCT road, number AS from_number FROM houses),
stretches AS (
    SELECT road, from_number, max(number) AS to_number, count(*) AS accidents,
           CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(injuries) AS BIGINT) AS injuries
    FROM starts JOIN houses USING (road) WHERE number BETWEEN from_number AND from_number + 99 GROUP BY road, from_number
)
SELECT s.*, (SELECT count(*) FROM houses h WHERE h.road = s.road) AS road_accidents
FROM stretches s QUALIFY row_number() OVER (PARTITION BY road ORDER BY accidents DESC, from_number) = 1
