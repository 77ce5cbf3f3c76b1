-- State cohorts joined to every later visit year of their donors.
WITH v AS (SELECT DISTINCT v.donor_id, year(v.visit_date) AS y, s.state
           FROM visit_sites v LEFT JOIN sites s ON s.site_id = v.site_id WHERE v.donor_id IS NOT NULL),
last AS (SELECT year(MAX(visit_date)) AS ymax FROM visit_sites),
sizes AS (SELECT state, y, COUNT(*) AS size FROM v WHERE state IS NOT NULL GROUP BY state, y),
grid AS (SELECT state, y, size, unnest(generate_series(0, ymax - y)) AS n FROM sizes, last),
kept AS (SELECT c.state, c.y, l.y - c.y AS n, COUNT(DISTINCT c.donor_id) AS retained,
                COUNT(DISTINCT CASE WHEN l.state = c.state THEN c.donor_id END) AS inside
         FROM v c JOIN v l ON l.donor_id = c.donor_id AND l.y >= c.y WHERE c.state IS NOT NULL GROUP BY c.state, c.y, l.y - c.y)
SELECT g.state, CAST(g.y AS INT) AS cohort_year, CAST(g.n AS INT) AS years_since, g.size AS cohort_size,
       COALESCE(k.retained, 0) AS retained, COALESCE(k.inside, 0) AS retained_in_state,
       CAST(round_even(COALESCE(k.retained, 0) / g.size * 100, 0) AS INT) AS pct
FROM grid g LEFT JOIN kept k ON k.state = g.state AND k.y = g.y AND k.n = g.n
