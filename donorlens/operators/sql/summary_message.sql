-- The latest summary as text.
WITH per_day AS (SELECT date, SUM(daily) AS t FROM donations_state WHERE state = 'Veloria' GROUP BY date),
s AS (SELECT MAX(date) AS as_of, COALESCE(arg_max(t, date), 0) AS latest, COALESCE(SUM(t) FILTER (WHERE year(date) = 2024), 0) AS total
      FROM per_day)
SELECT CASE WHEN as_of IS NULL THEN 'No national donation data is available'
            ELSE printf('Donations on %s : +%d , total for %d so far : %d', strftime(as_of, '%Y-%m-%d'), latest, 2024, total)
       END AS message
FROM s
