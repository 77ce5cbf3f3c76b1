-- Distinct donors per year whose first year is earlier.
WITH first AS (SELECT donor_id, MIN(year(visit_date)) AS first_year
               FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id)
SELECT CAST(year(v.visit_date) AS INT) AS year, COUNT(DISTINCT v.donor_id) AS donors
FROM visits v JOIN first f ON v.donor_id = f.donor_id
WHERE year(v.visit_date) > f.first_year
GROUP BY year(v.visit_date)
