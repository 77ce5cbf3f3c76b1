-- Donors and lapsed donors by first year.
WITH spans AS (SELECT donor_id, MIN(visit_date) AS f, MAX(visit_date) AS l
               FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id)
SELECT CAST(year(f) AS INT) AS first_year, COUNT(*) AS donors,
       COUNT(*) FILTER (WHERE l <= (SELECT MAX(visit_date) - 365 FROM visits)) AS lapsed,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE l <= (SELECT MAX(visit_date) - 365 FROM visits)) / COUNT(*) AS pct
FROM spans GROUP BY year(f)
