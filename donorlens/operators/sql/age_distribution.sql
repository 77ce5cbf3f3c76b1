-- Visit rows in 2023 per fifteen-band group, every band listed.
WITH banded AS (SELECT CASE WHEN (year(visit_date) - birth_date) >= 17 AND (year(visit_date) - birth_date) < 25 THEN '17-24'
          WHEN (year(visit_date) - birth_date) >= 25 AND (year(visit_date) - birth_date) < 30 THEN '25-29'
          WHEN (year(visit_date) - birth_date) >= 30 AND (year(visit_date) - birth_date) < 35 THEN '30-34'
          WHEN (year(visit_date) - birth_date) >= 35 AND (year(visit_date) - birth_date) < 40 THEN '35-39'
          WHEN (year(visit_date) - birth_date) >= 40 AND (year(visit_date) - birth_date) < 45 THEN '40-44'
          WHEN (year(visit_date) - birth_date) >= 45 AND (year(visit_date) - birth_date) < 50 THEN '45-49'
          WHEN (year(visit_date) - birth_date) >= 50 AND (year(visit_date) - birth_date) < 55 THEN '50-54'
          WHEN (year(visit_date) - birth_date) >= 55 AND (year(visit_date) - birth_date) < 60 THEN '55-59'
          WHEN (year(visit_date) - birth_date) >= 60 AND (year(visit_date) - birth_date) < 65 THEN '60-64'
          WHEN (year(visit_date) - birth_date) >= 65 AND (year(visit_date) - birth_date) < 70 THEN '65-69'
          WHEN (year(visit_date) - birth_date) >= 70 AND (year(visit_date) - birth_date) < 75 THEN '70-74'
          WHEN (year(visit_date) - birth_date) >= 75 AND (year(visit_date) - birth_date) < 80 THEN '75-79'
          WHEN (year(visit_date) - birth_date) >= 80 AND (year(visit_date) - birth_date) < 85 THEN '80-84'
          WHEN (year(visit_date) - birth_date) >= 85 AND (year(visit_date) - birth_date) < 90 THEN '85-89'
          WHEN (year(visit_date) - birth_date) >= 90 AND (year(visit_date) - birth_date) < 100 THEN '90+' END AS age_group
                FROM visits WHERE year(visit_date) = 2023)
SELECT b.age_group, COUNT(x.age_group) AS visits
FROM (VALUES ('17-24'), ('25-29'), ('30-34'), ('35-39'), ('40-44'), ('45-49'), ('50-54'), ('55-59'), ('60-64'), ('65-69'), ('70-74'), ('75-79'), ('80-84'), ('85-89'), ('90+')) AS b(age_group) LEFT JOIN banded x ON x.age_group = b.age_group
GROUP BY b.age_group
