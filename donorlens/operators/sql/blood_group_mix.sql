-- National donations per year and blood group, 2019 to 2024, with the share of the year's groups.
WITH y AS (SELECT year(date) AS year,
                  COALESCE(SUM(blood_a), 0) AS a, COALESCE(SUM(blood_b), 0) AS b,
                  COALESCE(SUM(blood_o), 0) AS o, COALESCE(SUM(blood_ab), 0) AS ab
           FROM donations_state WHERE state = 'Veloria' AND year(date) BETWEEN 2019 AND 2024 GROUP BY 1),
g AS (SELECT year, 'A' AS blood_group, a AS donations FROM y
      UNION ALL SELECT year, 'B', b FROM y
      UNION ALL SELECT year, 'O', o FROM y
      UNION ALL SELECT year, 'AB', ab FROM y)
SELECT CAST(year AS INT) AS year, blood_group, CAST(donations AS BIGINT) AS donations,
       CAST(100 AS DOUBLE) * donations / NULLIF(SUM(donations) OVER (PARTITION BY year), 0) AS share_pct
FROM g
