-- Intake retention: cohorts by first year, as a join of donor-years to first years.
WITH bounds AS (SELECT year(MIN(visit_date)) AS ymin, year(MAX(visit_date)) AS ymax FROM visits),
years AS (SELECT unnest(generate_series(ymin, ymax)) AS cohort_year, ymax FROM bounds WHERE ymin IS NOT NULL),
grid AS (SELECT cohort_year, unnest(generate_series(0, ymax - cohort_year)) AS years_since FROM years),
seen AS (SELECT DISTINCT donor_id, year(visit_date) AS year FROM visits WHERE donor_id IS NOT NULL),
first AS (SELECT donor_id, MIN(year) AS first_year FROM seen GROUP BY donor_id),
sizes AS (SELECT first_year, COUNT(*) AS size FROM first GROUP BY first_year),
kept AS (SELECT f.first_year AS cohort_year, s.year - f.first_year AS years_since, COUNT(*) AS retained
         FROM first f JOIN seen s ON s.donor_id = f.donor_id GROUP BY 1, 2)
SELECT CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.years_since AS INT) AS years_since,
       CAST(COALESCE(s.size, 0) AS BIGINT) AS cohort_size,
       CAST(COALESCE(k.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(round_even(COALESCE(k.retained, 0) / NULLIF(s.size, 0) * 100, 0), 0) AS INT) AS pct
FROM grid g
LEFT JOIN sizes s ON s.first_year = g.cohort_year
LEFT JOIN kept k ON k.cohort_year = g.cohort_year AND k.years_since = g.years_since
