-- Donors whose last visit is at least 365 days before the log's latest date.
SELECT donor_id, MAX(visit_date) AS last_donation
FROM visits WHERE donor_id IS NOT NULL
GROUP BY donor_id
HAVING MAX(visit_date) <= (SELECT MAX(visit_date) - 365 FROM visits)
