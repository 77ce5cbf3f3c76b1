-- The k = 1 triangle as a square table for a log spanning 2012 to 2024 (offsets 0 to 12).
WITH retention AS (
WITH bounds AS (SELECT year(MIN(visit_date)) AS ymin, year(MAX(visit_date)) AS ymax FROM visits),
years AS (SELECT unnest(generate_series(ymin, ymax)) AS cohort_year, ymax FROM bounds WHERE ymin IS NOT NULL),
grid AS (SELECT cohort_year, unnest(generate_series(0, ymax - cohort_year)) AS years_since FROM years),
donor_years AS (SELECT donor_id, year(visit_date) AS year, COUNT(*) AS c
                FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id, year(visit_date)),
members AS (SELECT donor_id, year FROM donor_years WHERE c >= 1),
sizes AS (SELECT year, COUNT(*) AS size FROM members GROUP BY year),
kept AS (SELECT m.year AS cohort_year, d.year - m.year AS years_since, COUNT(*) AS retained
         FROM members m JOIN donor_years d ON d.donor_id = m.donor_id AND d.year >= m.year
         GROUP BY m.year, d.year - m.year)
SELECT CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.years_since AS INT) AS years_since,
       CAST(COALESCE(s.size, 0) AS BIGINT) AS cohort_size,
       CAST(COALESCE(k.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(round_even(COALESCE(k.retained, 0) / NULLIF(s.size, 0) * 100, 0), 0) AS INT) AS pct
FROM grid g
LEFT JOIN sizes s ON s.year = g.cohort_year
LEFT JOIN kept k ON k.cohort_year = g.cohort_year AND k.years_since = g.years_since
)
SELECT cohort_year,
       CAST(COALESCE(MAX(CASE WHEN years_since = 0 THEN pct END), 0) AS INT) AS n0,
       CAST(COALESCE(MAX(CASE WHEN years_since = 1 THEN pct END), 0) AS INT) AS n1,
       CAST(COALESCE(MAX(CASE WHEN years_since = 2 THEN pct END), 0) AS INT) AS n2,
       CAST(COALESCE(MAX(CASE WHEN years_since = 3 THEN pct END), 0) AS INT) AS n3,
       CAST(COALESCE(MAX(CASE WHEN years_since = 4 THEN pct END), 0) AS INT) AS n4,
       CAST(COALESCE(MAX(CASE WHEN years_since = 5 THEN pct END), 0) AS INT) AS n5,
       CAST(COALESCE(MAX(CASE WHEN years_since = 6 THEN pct END), 0) AS INT) AS n6,
       CAST(COALESCE(MAX(CASE WHEN years_since = 7 THEN pct END), 0) AS INT) AS n7,
       CAST(COALESCE(MAX(CASE WHEN years_since = 8 THEN pct END), 0) AS INT) AS n8,
       CAST(COALESCE(MAX(CASE WHEN years_since = 9 THEN pct END), 0) AS INT) AS n9,
       CAST(COALESCE(MAX(CASE WHEN years_since = 10 THEN pct END), 0) AS INT) AS n10,
       CAST(COALESCE(MAX(CASE WHEN years_since = 11 THEN pct END), 0) AS INT) AS n11,
       CAST(COALESCE(MAX(CASE WHEN years_since = 12 THEN pct END), 0) AS INT) AS n12
FROM retention GROUP BY cohort_year
