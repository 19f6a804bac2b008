, stripped AS (
    SELECT accident_id, lon, lat, nullif(trim(district, ' 　'), '') AS district, nullif(trim(location, ' 　'), '') AS place,
           CASE WHEN lon BETWEEN 121 AND 122 AND lat BETWEEN 24 AND 26 THEN 'given'
                WHEN lat BETWEEN 121 AND 122 AND lon BETWEEN 24 AND 26 THEN 'swapped' END AS source
    FROM accidents
),
numbered_districts AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(district, '^[0-9]([^0-9]|$)') THEN '0' || district ELSE district END AS district,
                      CASE WHEN source = 'swapped' THEN lat WHEN source = 'given' THEN lon END AS lon,
                      CASE WHEN source = 'swapped' THEN lon WHEN source = 'given' THEN lat END AS lat)
    FROM stripped
),
medians AS (
    SELECT district, place, median(lon) AS mid_lon, median(lat) AS mid_lat
    FROM numbered_districts WHERE source IS NOT NULL GROUP BY district, place
)
SELECT accident_id, n.district, coalesce(lon, mid_lon) AS lon, coalesce(lat, mid_lat) AS lat,
       coalesce(source, CASE WHEN mid_lon IS NOT NULL THEN 'same place' END, 'none') AS coord_source
FROM numbered_districts n LEFT JOIN medians m ON m.district = n.district AND m.place = n.place
