-- New for every visit in the donor's first calendar year, Returning after it.
SELECT donor_id, visit_date, birth_date,
       CAST(year(visit_date) AS INT) AS donation_year,
       CAST(first_year AS INT) AS first_donation_year,
       CASE WHEN year(visit_date) = first_year THEN 'New' ELSE 'Returning' END AS donor_status
FROM (SELECT *, MIN(year(visit_date)) OVER (PARTITION BY donor_id) AS first_year
      FROM visits WHERE donor_id IS NOT NULL)
