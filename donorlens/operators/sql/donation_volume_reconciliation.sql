-- Published national donations against logged visit rows per year, 2012 to 2024.
WITH years AS (SELECT CAST(range AS INT) AS year FROM range(2012, 2025)),
pub AS (SELECT year(date) AS year, SUM(daily) AS p FROM donations_state WHERE state = 'Veloria' GROUP BY 1),
log AS (SELECT year(visit_date) AS year, COUNT(*) AS l FROM visits GROUP BY 1)
SELECT y.year, CAST(COALESCE(p, 0) AS BIGINT) AS published, CAST(COALESCE(l, 0) AS BIGINT) AS logged,
       CAST(COALESCE(p, 0) - COALESCE(l, 0) AS BIGINT) AS difference,
       CAST(100 AS DOUBLE) * COALESCE(l, 0) / NULLIF(COALESCE(p, 0), 0) AS coverage_pct
FROM years y LEFT JOIN pub ON pub.year = y.year LEFT JOIN log ON log.year = y.year
