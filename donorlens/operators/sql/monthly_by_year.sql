-- National donations per year and month of the year, 2019 to 2024.
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       strftime(MIN(date), '%b') AS month_label,
       CAST(SUM(COALESCE(daily, 0)) AS BIGINT) AS total_donations
FROM donations_state WHERE state = 'Veloria' AND year(date) BETWEEN 2019 AND 2024
GROUP BY year(date), month(date)
