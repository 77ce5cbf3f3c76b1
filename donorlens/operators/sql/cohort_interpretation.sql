-- The k = 1 retention cell for 2023 after one year, as a sentence.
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
),
ask AS (SELECT 2023 AS cohort_year, 1 AS years_since, 1 AS min_visits)
SELECT CAST(a.cohort_year AS INT) AS cohort_year, CAST(a.years_since AS INT) AS years_since,
       CAST(a.min_visits AS INT) AS min_visits, r.pct,
       CASE WHEN r.pct IS NOT NULL
            THEN printf('%d%% of donors who gave at least %d times in %d came back in %d',
                        r.pct, a.min_visits, a.cohort_year, a.cohort_year + a.years_since)
            ELSE printf('Interpretation not available for cohort %d after %d years', a.cohort_year, a.years_since)
       END AS message
FROM ask a LEFT JOIN retention r ON r.cohort_year = a.cohort_year AND r.years_since = a.years_since
