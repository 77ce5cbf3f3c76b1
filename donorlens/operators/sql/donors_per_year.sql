-- Distinct donors per year.
SELECT CAST(year(visit_date) AS INT) AS year, COUNT(DISTINCT donor_id) AS donors
FROM visits WHERE donor_id IS NOT NULL
GROUP BY year(visit_date)
