-- Yearly national new donors 2019 to 2024 from readable counts, with the latest national date.
SELECT CAST(year(date) AS INT) AS year,
       CAST(COALESCE(SUM(CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(total) AS DECIMAL(28, 6)) END), 0) AS BIGINT) AS new_donors,
       (SELECT MAX(date) FROM newdonors_state WHERE state = 'Veloria') AS as_of
FROM newdonors_state
WHERE state = 'Veloria' AND year(date) BETWEEN 2019 AND 2024
GROUP BY year(date)
