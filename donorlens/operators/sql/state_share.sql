-- State totals 2019 to 2024 and their share of the sum over states.
WITH t AS (SELECT state, CAST(COALESCE(SUM(daily), 0) AS BIGINT) AS total_donations
           FROM donations_state
           WHERE state IS NOT NULL AND state <> 'Veloria' AND year(date) BETWEEN 2019 AND 2024
           GROUP BY state),
s AS (SELECT state, total_donations,
             CAST(100 AS DOUBLE) * total_donations / NULLIF(SUM(total_donations) OVER (), 0) AS share_pct
      FROM t)
SELECT state, total_donations, share_pct,
       format('{:,}', total_donations) || ' (' || printf('%.1f', share_pct) || '%)' AS label
FROM s
