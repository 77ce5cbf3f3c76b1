-- Donors per year whose previous visit year is at least two years earlier, against all donors that year.
WITH seen AS (SELECT DISTINCT donor_id, year(visit_date) AS year FROM visits WHERE donor_id IS NOT NULL),
prior AS (SELECT s.donor_id, s.year, MAX(p.year) AS previous_year
          FROM seen s LEFT JOIN seen p ON p.donor_id = s.donor_id AND p.year < s.year
          GROUP BY s.donor_id, s.year)
SELECT CAST(year AS INT) AS year,
       COUNT(*) FILTER (WHERE year - previous_year >= 2) AS reactivated,
       COUNT(*) AS donors,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE year - previous_year >= 2) / COUNT(*) AS pct
FROM prior GROUP BY year
