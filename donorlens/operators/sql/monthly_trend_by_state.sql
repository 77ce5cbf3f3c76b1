-- Monthly donations per state 2019 to 2024.
SELECT state, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(COALESCE(daily, 0)) AS BIGINT) AS total_donations
FROM donations_state
WHERE state IS NOT NULL AND state <> 'Veloria' AND year(date) BETWEEN 2019 AND 2024
GROUP BY 1, 2
