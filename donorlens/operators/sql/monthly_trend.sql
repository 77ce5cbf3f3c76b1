-- Monthly national donations 2019 to 2024 with the latest month marked.
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(COALESCE(daily, 0)) AS t
           FROM donations_state WHERE state = 'Veloria' AND year(date) BETWEEN 2019 AND 2024 GROUP BY 1)
SELECT month, strftime(month, '%b %Y') AS month_label, CAST(t AS BIGINT) AS total_donations,
       month = (SELECT MAX(month) FROM m) AS is_latest
FROM m
