-- Distinct new and returning donors per year.
WITH first AS (SELECT donor_id, MIN(year(visit_date)) AS first_year
               FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id),
     seen AS (SELECT DISTINCT donor_id, year(visit_date) AS year FROM visits WHERE donor_id IS NOT NULL)
SELECT CAST(s.year AS INT) AS year,
       COUNT(*) FILTER (WHERE s.year = f.first_year) AS new_donors,
       COUNT(*) FILTER (WHERE s.year > f.first_year) AS returning_donors
FROM seen s JOIN first f ON s.donor_id = f.donor_id
GROUP BY s.year
