SELECT CAST(count(*) AS BIGINT) AS matched, CAST(count(*) AS BIGINT) AS total FROM accidents
