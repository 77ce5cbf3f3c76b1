-- Published new donors per state and year 2019 to 2024, every year for every state seen.
WITH r AS (SELECT state, year(date) AS year, CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(total) AS DECIMAL(28, 6)) END AS n
           FROM newdonors_state
           WHERE state IS NOT NULL AND state <> 'Veloria' AND year(date) BETWEEN 2019 AND 2024),
states AS (SELECT DISTINCT state FROM r),
grid AS (SELECT state, y.year FROM states, range(2019, 2025) AS y(year))
SELECT g.state, CAST(g.year AS INT) AS year, CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS new_donors
FROM grid g LEFT JOIN r ON r.state = g.state AND r.year = g.year
GROUP BY g.state, g.year
