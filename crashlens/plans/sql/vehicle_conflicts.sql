, firsts AS (
    SELECT a.accident_id, is_fatal, injuries, vehicle_category AS first_category
    FROM accidents a JOIN parties p ON p.accident_id = a.accident_id AND p.party_seq = 1
),
others AS (
    SELECT DISTINCT accident_id, vehicle_category FROM parties WHERE party_seq IS DISTINCT FROM 1
),
pairs AS (
    SELECT f.*, CASE WHEN o.accident_id IS NULL THEN 'none' ELSE o.vehicle_category END AS other_category
    FROM firsts f LEFT JOIN others o ON o.accident_id = f.accident_id
),
totals AS (
    SELECT first_category AS category, count(*) AS total FROM firsts GROUP BY first_category
)
SELECT first_category, other_category, count(*) AS accidents, CAST(sum(is_fatal) AS BIGINT) AS fatal_accidents,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries, ((20000 * count(*) + total) // (2 * total)) / 100 AS pct
FROM pairs JOIN totals ON category IS NOT DISTINCT FROM first_category
GROUP BY first_category, other_category, total
