, counted AS (
    SELECT accident_id, count(*) FILTER (injury_code = 1) AS party_deaths_24h,
           count(*) FILTER (injury_code = 2) AS party_deaths_2_30d, count(*) FILTER (injury_code = 3) AS party_injuries,
           count(*) FILTER (injury_code IS NULL OR injury_code NOT IN (1, 2, 3, 4)) AS unknown_parties
    FROM parties GROUP BY accident_id
)
SELECT accident_id, deaths_24h, party_deaths_24h, deaths_2_30d, party_deaths_2_30d, injuries, party_injuries, unknown_parties
FROM accidents JOIN counted USING (accident_id)
WHERE deaths_24h IS DISTINCT FROM party_deaths_24h OR deaths_2_30d IS DISTINCT FROM party_deaths_2_30d
   OR injuries IS DISTINCT FROM party_injuries
