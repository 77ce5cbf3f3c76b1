-- Returning visits within 365 * h days of the previous visit, per distinct donor.
WITH gapped AS (
  SELECT year(visit_date) AS year,
         MIN(year(visit_date)) OVER (PARTITION BY donor_id) AS first_year,
         visit_date - LAG(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS gap
  FROM visits WHERE donor_id IS NOT NULL),
horizons AS (SELECT * FROM (VALUES (1), (2)) AS t(h)),
donors AS (SELECT COUNT(DISTINCT donor_id) AS n FROM visits WHERE donor_id IS NOT NULL),
counts AS (
  SELECT h, COUNT(*) FILTER (WHERE year > first_year AND gap <= 365 * h) AS return_visits
  FROM horizons, gapped GROUP BY h)
SELECT CAST(h AS INT) AS horizon_years, return_visits, n AS donors,
       CAST(return_visits AS DOUBLE) / NULLIF(n, 0) AS rate
FROM counts, donors
