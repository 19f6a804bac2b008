, daily AS (
    SELECT district, date, CAST(count(*) AS BIGINT) AS n, CAST(date - DATE '1970-01-01' AS BIGINT) AS day_no
    FROM accidents WHERE date IS NOT NULL GROUP BY district, date
),
daily_windows AS (
    SELECT district, date, n,
           CAST(sum(n) OVER (PARTITION BY district ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS window_n
    FROM daily
)
SELECT district, date, n, window_n, CAST((200 * window_n + 7) // 14 AS DOUBLE) / 100 AS avg_n
FROM daily_windows
ORDER BY district NULLS FIRST, date
