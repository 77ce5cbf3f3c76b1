-- Visit rows per (donor, year); rows without a donor id left out.
SELECT donor_id, CAST(year(visit_date) AS INT) AS year, COUNT(*) AS donation_count
FROM visits WHERE donor_id IS NOT NULL
GROUP BY donor_id, year(visit_date)
