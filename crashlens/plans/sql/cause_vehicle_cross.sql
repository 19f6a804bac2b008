, top_causes AS (
    SELECT cause_code, CAST(count(*) AS BIGINT) AS cause_n FROM accidents
    WHERE cause_code IS NOT NULL GROUP BY cause_code ORDER BY cause_n DESC, cause_code LIMIT 5
),
per_vehicle AS (
    SELECT t.cause_code, t.cause_n, p.vehicle_code, CAST(count(*) AS BIGINT) AS n
    FROM parties p JOIN top_causes t ON p.cause_code_individual = t.cause_code
    GROUP BY t.cause_code, t.cause_n, p.vehicle_code
),
ranked AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY cause_code) AS BIGINT) AS cause_total
    FROM per_vehicle
),
kept AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY cause_code ORDER BY n DESC, vehicle_code) AS INTEGER) AS rank
    FROM ranked WHERE vehicle_code IS NOT NULL
)
SELECT k.cause_code, c.label AS cause_label, k.rank, k.vehicle_code, v.label AS vehicle_label, k.n,
       CAST((20000 * k.n + k.cause_total) // (2 * k.cause_total) AS DOUBLE) / 100 AS pct
FROM kept k
LEFT JOIN cause_codes c ON c.code = k.cause_code
LEFT JOIN vehicle_codes v ON v.code = k.vehicle_code
WHERE k.rank <= 5
ORDER BY k.cause_n DESC, k.cause_code, k.rank
