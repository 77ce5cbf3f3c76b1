-- Donations and new donors per facility and year.
WITH d AS (SELECT hospital, year(date) AS year, SUM(daily) AS donations FROM donations_facility GROUP BY 1, 2),
n AS (SELECT hospital, year(date) AS year, SUM(total) AS new_donors FROM newdonors_facility GROUP BY 1, 2),
k AS (SELECT hospital, year FROM d UNION SELECT hospital, year FROM n)
SELECT k.hospital, CAST(k.year AS INT) AS year,
       CAST(COALESCE(d.donations, 0) AS BIGINT) AS donations,
       CAST(COALESCE(n.new_donors, 0) AS BIGINT) AS new_donors,
       CAST(100 AS DOUBLE) * COALESCE(n.new_donors, 0) / NULLIF(COALESCE(d.donations, 0), 0) AS new_share_pct
FROM k LEFT JOIN d ON d.hospital = k.hospital AND d.year = k.year
       LEFT JOIN n ON n.hospital = k.hospital AND n.year = k.year
