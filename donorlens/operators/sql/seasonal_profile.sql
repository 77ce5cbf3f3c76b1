-- Mean national donations per day by ISO weekday and by month, 2019 to 2024.
WITH per_day AS (SELECT date, CAST(COALESCE(SUM(daily), 0) AS BIGINT) AS t
                 FROM donations_state WHERE state = 'Veloria' AND year(date) BETWEEN 2019 AND 2024 GROUP BY date)
SELECT 'weekday' AS dimension, CAST(isodow(date) AS INT) AS bucket, strftime(date, '%a') AS label,
       COUNT(*) AS days, AVG(t) AS mean_daily
FROM per_day GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(month(date) AS INT), strftime(date, '%b'), COUNT(*), AVG(t)
FROM per_day GROUP BY 2, 3
