-- Reporting span and volume per facility.
SELECT hospital, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS report_days,
       CAST(COALESCE(SUM(daily), 0) AS BIGINT) AS total_donations,
       CAST(COALESCE(SUM(daily), 0) AS DOUBLE) / COUNT(DISTINCT date) AS mean_daily
FROM donations_facility GROUP BY hospital
