-- Age at each visit and its seven-band group.
SELECT donor_id, visit_date, birth_date,
       CAST((year(visit_date) - birth_date) AS INT) AS age_at_visit,
       CASE WHEN (year(visit_date) - birth_date) >= 17 AND (year(visit_date) - birth_date) < 25 THEN '17-24'
          WHEN (year(visit_date) - birth_date) >= 25 AND (year(visit_date) - birth_date) < 30 THEN '25-29'
          WHEN (year(visit_date) - birth_date) >= 30 AND (year(visit_date) - birth_date) < 35 THEN '30-34'
          WHEN (year(visit_date) - birth_date) >= 35 AND (year(visit_date) - birth_date) < 40 THEN '35-39'
          WHEN (year(visit_date) - birth_date) >= 40 AND (year(visit_date) - birth_date) < 45 THEN '40-44'
          WHEN (year(visit_date) - birth_date) >= 45 AND (year(visit_date) - birth_date) < 50 THEN '45-49'
          WHEN (year(visit_date) - birth_date) >= 50 AND (year(visit_date) - birth_date) < 55 THEN '50-54' END AS age_group
FROM visits
