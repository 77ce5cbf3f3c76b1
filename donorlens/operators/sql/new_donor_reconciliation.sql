-- Published national new donors against first-time donors in the log per year, 2012 to 2024.
WITH years AS (SELECT CAST(range AS INT) AS year FROM range(2012, 2025)),
pub AS (SELECT year(date) AS year, COALESCE(SUM(CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(total) AS DECIMAL(28, 6)) END), 0) AS p
        FROM newdonors_state WHERE state = 'Veloria' GROUP BY 1),
first AS (SELECT year(MIN(visit_date)) AS year FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id),
log AS (SELECT year, COUNT(*) AS f FROM first GROUP BY year)
SELECT y.year, CAST(COALESCE(p, 0) AS BIGINT) AS published, CAST(COALESCE(f, 0) AS BIGINT) AS from_log,
       CAST(COALESCE(p, 0) - COALESCE(f, 0) AS BIGINT) AS difference
FROM years y LEFT JOIN pub ON pub.year = y.year LEFT JOIN log ON log.year = y.year
