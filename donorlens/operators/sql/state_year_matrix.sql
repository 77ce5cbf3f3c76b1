-- State by year donations 2019 to 2024, national row and null states left out.
SELECT state,
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2019), 0) AS BIGINT) AS "2019",
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2020), 0) AS BIGINT) AS "2020",
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2021), 0) AS BIGINT) AS "2021",
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2022), 0) AS BIGINT) AS "2022",
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2023), 0) AS BIGINT) AS "2023",
       CAST(COALESCE(SUM(daily) FILTER (WHERE year(date) = 2024), 0) AS BIGINT) AS "2024"
FROM donations_state
WHERE state IS NOT NULL AND state <> 'Veloria' AND year(date) BETWEEN 2019 AND 2024
GROUP BY state
