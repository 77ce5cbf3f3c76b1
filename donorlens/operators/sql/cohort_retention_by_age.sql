-- Retention triangle at k = 1 per seven-band age group in the cohort year (age from the year's smallest birth year).
WITH bounds AS (SELECT year(MIN(visit_date)) AS ymin, year(MAX(visit_date)) AS ymax FROM visits),
years AS (SELECT unnest(generate_series(ymin, ymax)) AS cohort_year, ymax FROM bounds WHERE ymin IS NOT NULL),
bands AS (SELECT * FROM (VALUES ('17-24'), ('25-29'), ('30-34'), ('35-39'), ('40-44'), ('45-49'), ('50-54')) AS b(age_group)),
grid AS (SELECT b.age_group, y.cohort_year, unnest(generate_series(0, y.ymax - y.cohort_year)) AS years_since FROM years y, bands b),
donor_years AS (SELECT donor_id, year(visit_date) AS year, COUNT(*) AS c, MIN(birth_date) AS birth_year
                FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id, year(visit_date)),
members AS (SELECT donor_id, year,
                   CASE WHEN (year - birth_year) >= 17 AND (year - birth_year) < 25 THEN '17-24'
          WHEN (year - birth_year) >= 25 AND (year - birth_year) < 30 THEN '25-29'
          WHEN (year - birth_year) >= 30 AND (year - birth_year) < 35 THEN '30-34'
          WHEN (year - birth_year) >= 35 AND (year - birth_year) < 40 THEN '35-39'
          WHEN (year - birth_year) >= 40 AND (year - birth_year) < 45 THEN '40-44'
          WHEN (year - birth_year) >= 45 AND (year - birth_year) < 50 THEN '45-49'
          WHEN (year - birth_year) >= 50 AND (year - birth_year) < 55 THEN '50-54' END AS age_group
            FROM donor_years WHERE c >= 1),
sizes AS (SELECT age_group, year, COUNT(*) AS size FROM members WHERE age_group IS NOT NULL GROUP BY 1, 2),
kept AS (SELECT m.age_group, m.year AS cohort_year, d.year - m.year AS years_since, COUNT(*) AS retained
         FROM members m JOIN donor_years d ON d.donor_id = m.donor_id AND d.year >= m.year
         WHERE m.age_group IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.age_group, CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.years_since AS INT) AS years_since,
       CAST(COALESCE(s.size, 0) AS BIGINT) AS cohort_size,
       CAST(COALESCE(k.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(round_even(COALESCE(k.retained, 0) / NULLIF(s.size, 0) * 100, 0), 0) AS INT) AS pct
FROM grid g
LEFT JOIN sizes s ON s.age_group = g.age_group AND s.year = g.cohort_year
LEFT JOIN kept k ON k.age_group = g.age_group AND k.cohort_year = g.cohort_year AND k.years_since = g.years_since
