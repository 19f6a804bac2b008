SELECT g.vehicle_code, v.label, g.n, CAST((20000 * g.n + g.t) // (2 * g.t) AS DOUBLE) / 100 AS pct
FROM (SELECT vehicle_code, CAST(count(*) AS BIGINT) AS n,
             (SELECT CAST(count(*) AS BIGINT) FROM parties WHERE vehicle_code IS NOT NULL) AS t
      FROM parties WHERE vehicle_code IS NOT NULL GROUP BY vehicle_code) g
LEFT JOIN vehicle_codes v ON v.code = g.vehicle_code
ORDER BY g.n DESC, g.vehicle_code
