-- Retention triangles at k = 1, 3 and 6 as a self-join of donor-years.
WITH bounds AS (SELECT year(MIN(visit_date)) AS ymin, year(MAX(visit_date)) AS ymax FROM visits),
years AS (SELECT unnest(generate_series(ymin, ymax)) AS cohort_year, ymax FROM bounds WHERE ymin IS NOT NULL),
grid AS (SELECT t.k, cohort_year, unnest(generate_series(0, ymax - cohort_year)) AS years_since
         FROM years, (VALUES (1), (3), (6)) AS t(k)),
donor_years AS (SELECT donor_id, year(visit_date) AS year, COUNT(*) AS c
                FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id, year(visit_date)),
members AS (SELECT t.k, donor_id, year FROM donor_years, (VALUES (1), (3), (6)) AS t(k) WHERE c >= t.k),
sizes AS (SELECT k, year, COUNT(*) AS size FROM members GROUP BY k, year),
kept AS (SELECT m.k, m.year AS cohort_year, d.year - m.year AS years_since, COUNT(*) AS retained
         FROM members m JOIN donor_years d ON d.donor_id = m.donor_id AND d.year >= m.year
         GROUP BY m.k, m.year, d.year - m.year)
SELECT CAST(g.k AS INT) AS min_visits, CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.years_since AS INT) AS years_since,
       CAST(COALESCE(s.size, 0) AS BIGINT) AS cohort_size,
       CAST(COALESCE(kp.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(round_even(COALESCE(kp.retained, 0) / NULLIF(s.size, 0) * 100, 0), 0) AS INT) AS pct
FROM grid g
LEFT JOIN sizes s ON s.k = g.k AND s.year = g.cohort_year
LEFT JOIN kept kp ON kp.k = g.k AND kp.cohort_year = g.cohort_year AND kp.years_since = g.years_since
