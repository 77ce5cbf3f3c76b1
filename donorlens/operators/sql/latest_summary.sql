-- Latest national date, its count, and the 2024 national total.
WITH per_day AS (SELECT date, SUM(daily) AS t FROM donations_state WHERE state = 'Veloria' GROUP BY date)
SELECT 2024 AS year, MAX(date) AS as_of,
       CAST(COALESCE(arg_max(t, date), 0) AS BIGINT) AS latest_count,
       CAST(COALESCE(SUM(t) FILTER (WHERE year(date) = 2024), 0) AS BIGINT) AS year_total
FROM per_day
