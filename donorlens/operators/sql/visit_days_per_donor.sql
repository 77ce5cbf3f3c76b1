-- Distinct visit dates per donor.
SELECT donor_id, COUNT(DISTINCT visit_date) AS visit_days
FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id
