, long_rows AS (
    SELECT 'rain x fatal' AS test, CAST(is_rain AS VARCHAR) AS level, is_fatal AS outcome FROM model_rows
    UNION ALL SELECT 'time period x fatal', time_period, is_fatal FROM model_rows
    UNION ALL SELECT 'vehicle group x fatal', vehicle_group, is_fatal FROM model_rows
),
kept AS (SELECT * FROM long_rows WHERE level IS NOT NULL),
levels AS (SELECT DISTINCT test, level FROM kept),
outcomes AS (SELECT DISTINCT test, outcome FROM kept),
cells AS (
    SELECT l.test, l.level, o.outcome,
           (SELECT count(*) FROM kept k WHERE k.test = l.test AND k.level = l.level AND k.outcome = o.outcome) AS n
    FROM levels l JOIN outcomes o ON o.test = l.test
),
margins AS (
    SELECT *,
           sum(n) OVER (PARTITION BY test, level) AS row_total,
           sum(n) OVER (PARTITION BY test, outcome) AS col_total,
           sum(n) OVER (PARTITION BY test) AS big_n,
           (SELECT count(*) FROM levels x WHERE x.test = cells.test) AS r,
           (SELECT count(*) FROM outcomes x WHERE x.test = cells.test) AS c
    FROM cells
),
terms AS (
    SELECT *, (r - 1) * (c - 1) AS dof,
           CAST(row_total AS DOUBLE) * col_total / big_n AS e
    FROM margins
),
stats AS (
    SELECT test, any_value(dof) AS dof, any_value(big_n) AS big_n, least(any_value(r), any_value(c)) AS k,
           CASE WHEN any_value(dof) = 0 THEN 0.0 ELSE
               sum(pow(abs(n - e) - CASE WHEN dof = 1 THEN least(0.5, abs(n - e)) ELSE 0.0 END, 2) / e) END AS chi2
    FROM terms GROUP BY test
),
tails AS (
    SELECT s.test,
           CASE WHEN s.dof = 0 OR s.chi2 <= 0 THEN 1.0 ELSE
               greatest(0.0, 1.0 - (SELECT sum(exp((s.dof / 2.0 + i) * ln(s.chi2 / 2.0) - s.chi2 / 2.0
                                               - lgamma(s.dof / 2.0 + i + 1)))
                                    FROM range(0, 2000) t(i))) END AS p
    FROM stats s
)
SELECT s.test, round(s.chi2, 3) AS chi2, CAST(s.dof AS INTEGER) AS dof, round(t.p, 5) AS p_value,
       CASE WHEN s.k > 1 THEN round(sqrt(s.chi2 / (s.big_n * (s.k - 1))), 4) END AS cramers_v,
       CASE WHEN t.p < 0.05 THEN 'yes' ELSE 'no' END AS significant
FROM stats s JOIN tails t USING (test)
ORDER BY CASE s.test WHEN 'rain x fatal' THEN 0 WHEN 'time period x fatal' THEN 1 ELSE 2 END
