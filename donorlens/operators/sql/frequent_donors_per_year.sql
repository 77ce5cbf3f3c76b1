-- Frequent (at least six visit rows) and all donors per year.
SELECT CAST(year AS INT) AS year,
       COUNT(*) FILTER (WHERE c >= 6) AS frequent,
       COUNT(*) AS donors,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE c >= 6) / COUNT(*) AS pct
FROM (SELECT donor_id, year(visit_date) AS year, COUNT(*) AS c
      FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id, year(visit_date))
GROUP BY year
