-- Distinct new and returning donors per year and seven-band group, 2019 to 2024.
WITH tagged AS (
  SELECT donor_id, year(visit_date) AS year,
         year(visit_date) = MIN(year(visit_date)) OVER (PARTITION BY donor_id) AS is_new,
         CASE WHEN (year(visit_date) - birth_date) >= 17 AND (year(visit_date) - birth_date) < 25 THEN '17-24'
          WHEN (year(visit_date) - birth_date) >= 25 AND (year(visit_date) - birth_date) < 30 THEN '25-29'
          WHEN (year(visit_date) - birth_date) >= 30 AND (year(visit_date) - birth_date) < 35 THEN '30-34'
          WHEN (year(visit_date) - birth_date) >= 35 AND (year(visit_date) - birth_date) < 40 THEN '35-39'
          WHEN (year(visit_date) - birth_date) >= 40 AND (year(visit_date) - birth_date) < 45 THEN '40-44'
          WHEN (year(visit_date) - birth_date) >= 45 AND (year(visit_date) - birth_date) < 50 THEN '45-49'
          WHEN (year(visit_date) - birth_date) >= 50 AND (year(visit_date) - birth_date) < 55 THEN '50-54' END AS age_group
  FROM visits WHERE donor_id IS NOT NULL)
SELECT CAST(year AS INT) AS year, age_group,
       COUNT(DISTINCT donor_id) FILTER (WHERE is_new) AS new_donors,
       COUNT(DISTINCT donor_id) FILTER (WHERE NOT is_new) AS returning_donors
FROM tagged
WHERE year BETWEEN 2019 AND 2024 AND age_group IS NOT NULL
GROUP BY year, age_group
