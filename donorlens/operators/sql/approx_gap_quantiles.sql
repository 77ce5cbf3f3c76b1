-- Exact lower quantiles (smallest v with at least q * n values <= v) of returning-visit gaps per year.
WITH g AS (
  SELECT year(visit_date) AS year,
         MIN(year(visit_date)) OVER (PARTITION BY donor_id) AS first_year,
         visit_date - LAG(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS gap
  FROM visits WHERE donor_id IS NOT NULL),
r AS (SELECT year, gap, COUNT(*) OVER (PARTITION BY year) AS n,
             ROW_NUMBER() OVER (PARTITION BY year ORDER BY gap) AS rk
      FROM g WHERE year > first_year)
SELECT CAST(year AS INT) AS year, MAX(n) AS n,
       CAST(MIN(gap) FILTER (WHERE rk >= 0.5 * n) AS INT) AS p50_days,
       CAST(MIN(gap) FILTER (WHERE rk >= 0.9 * n) AS INT) AS p90_days
FROM r GROUP BY year
