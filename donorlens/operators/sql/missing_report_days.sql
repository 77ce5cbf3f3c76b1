-- Days within each state's own first..last dates on which it sent no row.
WITH sent AS (SELECT DISTINCT state AS entity, date FROM donations_state WHERE state IS NOT NULL),
spans AS (SELECT entity, MIN(date) AS f, MAX(date) AS l FROM sent GROUP BY entity),
calendar AS (SELECT entity, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT entity, date FROM calendar
EXCEPT
SELECT entity, date FROM sent
