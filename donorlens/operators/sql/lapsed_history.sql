-- Every visit row of the lapsed donors.
SELECT donor_id, visit_date, birth_date FROM visits
WHERE donor_id IN (SELECT donor_id FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id
                   HAVING MAX(visit_date) <= (SELECT MAX(visit_date) - 365 FROM visits))
