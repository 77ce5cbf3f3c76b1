-- Last visit row of each lapsed donor; on a tie, the greatest birth year.
WITH last AS (SELECT donor_id, MAX(visit_date) AS d FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id
              HAVING MAX(visit_date) <= (SELECT MAX(visit_date) - 365 FROM visits))
SELECT v.donor_id, v.visit_date, MAX(v.birth_date) AS birth_date
FROM visits v JOIN last l ON v.donor_id = l.donor_id AND v.visit_date = l.d
GROUP BY v.donor_id, v.visit_date
