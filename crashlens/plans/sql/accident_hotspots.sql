, cells AS (
    SELECT x.range AS cell_x, y.range AS cell_y, count(a.accident_id) AS n
    FROM range(12140, 12170) x CROSS JOIN range(2490, 2520) y
    LEFT JOIN accidents a ON floor(a.lon / 0.01) = x.range AND floor(a.lat / 0.01) = y.range
    GROUP BY ALL
),
area AS (
    SELECT count(*) AS cells, avg(n) AS mean, stddev_pop(n) AS spread FROM cells
),
blocks AS (
    SELECT c.cell_x, c.cell_y, c.n, count(*) AS w, sum(o.n) AS b
    FROM cells c JOIN cells o ON abs(o.cell_x - c.cell_x) <= 1 AND abs(o.cell_y - c.cell_y) <= 1
    GROUP BY ALL
),
scored AS (
    SELECT blocks.*, CASE WHEN spread > 0 THEN (b - w * mean) / (spread * sqrt((cells * w - w * w) / (cells - 1))) END AS z
    FROM blocks CROSS JOIN area
)
SELECT cell_x, cell_y, n, round(z, 4) AS z,
       CASE WHEN z >= 1.959963984540054 THEN 'hot' WHEN z <= -1.959963984540054 THEN 'cold' ELSE 'none' END AS hotspot
FROM scored
