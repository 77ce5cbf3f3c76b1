-- Donors per year (2019 to 2024) and seven-band group, and those whose latest earlier visit year is two or more years back.
WITH rows AS (SELECT DISTINCT donor_id, year(visit_date) AS year, birth_date FROM visits WHERE donor_id IS NOT NULL),
years AS (SELECT DISTINCT donor_id, year FROM rows),
prior AS (SELECT y.donor_id, y.year, MAX(p.year) AS previous_year
          FROM years y LEFT JOIN years p ON p.donor_id = y.donor_id AND p.year < y.year
          GROUP BY y.donor_id, y.year),
banded AS (SELECT DISTINCT r.donor_id, r.year,
                  CASE WHEN (r.year - r.birth_date) >= 17 AND (r.year - r.birth_date) < 25 THEN '17-24'
          WHEN (r.year - r.birth_date) >= 25 AND (r.year - r.birth_date) < 30 THEN '25-29'
          WHEN (r.year - r.birth_date) >= 30 AND (r.year - r.birth_date) < 35 THEN '30-34'
          WHEN (r.year - r.birth_date) >= 35 AND (r.year - r.birth_date) < 40 THEN '35-39'
          WHEN (r.year - r.birth_date) >= 40 AND (r.year - r.birth_date) < 45 THEN '40-44'
          WHEN (r.year - r.birth_date) >= 45 AND (r.year - r.birth_date) < 50 THEN '45-49'
          WHEN (r.year - r.birth_date) >= 50 AND (r.year - r.birth_date) < 55 THEN '50-54' END AS age_group,
                  COALESCE(r.year - pr.previous_year >= 2, FALSE) AS reactivated
           FROM rows r JOIN prior pr ON pr.donor_id = r.donor_id AND pr.year = r.year
           WHERE r.year BETWEEN 2019 AND 2024)
SELECT CAST(year AS INT) AS year, age_group,
       COUNT(*) FILTER (WHERE reactivated) AS reactivated,
       COUNT(*) AS donors,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE reactivated) / COUNT(*) AS pct
FROM banded WHERE age_group IS NOT NULL
GROUP BY year, age_group
