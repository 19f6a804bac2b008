, cells AS (
    SELECT vehicle_group AS level, is_fatal AS outcome FROM model_rows WHERE vehicle_group IS NOT NULL
),
per_level AS (
    SELECT level, count(*) FILTER (WHERE outcome = 0) AS n0, count(*) FILTER (WHERE outcome = 1) AS n1
    FROM cells GROUP BY level
)
SELECT level, 0 AS outcome, CAST(n0 AS BIGINT) AS n FROM per_level WHERE EXISTS (SELECT 1 FROM cells WHERE outcome = 0)
UNION ALL
SELECT level, 1, CAST(n1 AS BIGINT) FROM per_level WHERE EXISTS (SELECT 1 FROM cells WHERE outcome = 1)
ORDER BY level, outcome
