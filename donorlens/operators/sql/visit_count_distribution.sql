-- Donors per number of distinct visit days.
SELECT visit_days, COUNT(*) AS donors
FROM (SELECT donor_id, COUNT(DISTINCT visit_date) AS visit_days
      FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id)
GROUP BY visit_days
