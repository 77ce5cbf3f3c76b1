-- Donors counted by the year of their earliest visit.
SELECT CAST(first_year AS INT) AS year, COUNT(*) AS new_donors
FROM (SELECT donor_id, year(MIN(visit_date)) AS first_year
      FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id)
GROUP BY first_year
