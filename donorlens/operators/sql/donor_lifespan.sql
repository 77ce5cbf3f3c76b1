-- First and last visit per donor and the calendar years between them.
SELECT donor_id,
       MIN(visit_date) AS first_donation,
       MAX(visit_date) AS last_donation,
       CAST(year(MIN(visit_date)) AS INT) AS first_year,
       CAST(year(MAX(visit_date)) AS INT) AS last_year,
       CAST(year(MAX(visit_date)) - year(MIN(visit_date)) AS INT) AS years_active
FROM visits WHERE donor_id IS NOT NULL
GROUP BY donor_id
