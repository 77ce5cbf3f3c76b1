-- One row per real donor and day, with the donor's most frequent birth year.
WITH kept AS (SELECT * FROM visits WHERE donor_id IS NOT NULL AND donor_id <> '0000000000000000'),
births AS (SELECT donor_id, birth_date, row_number() OVER (PARTITION BY donor_id ORDER BY COUNT(*) DESC, birth_date) AS place
           FROM kept WHERE birth_date IS NOT NULL GROUP BY donor_id, birth_date)
SELECT k.donor_id, k.visit_date, CAST(any_value(b.birth_date) AS INT) AS birth_year, COUNT(*) AS visit_rows
FROM kept k LEFT JOIN births b ON b.donor_id = k.donor_id AND b.place = 1
GROUP BY k.donor_id, k.visit_date
