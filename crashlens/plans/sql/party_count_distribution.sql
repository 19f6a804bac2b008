SELECT CAST(parties AS INTEGER) AS parties, n, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct
FROM (SELECT parties, CAST(count(*) AS BIGINT) AS n, (SELECT count(DISTINCT accident_id) FROM parties WHERE accident_id > 0) AS t
      FROM (SELECT accident_id, count(*) AS parties FROM parties WHERE accident_id > 0 GROUP BY accident_id)
      GROUP BY parties)
ORDER BY parties
