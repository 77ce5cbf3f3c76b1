-- Per date: readable new-donor counts of states against the national row, and unreadable rows.
WITH p AS (SELECT date, state, CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(total) AS DECIMAL(28, 6)) END AS n FROM newdonors_state)
SELECT date,
       CAST(COALESCE(SUM(n) FILTER (WHERE state IS DISTINCT FROM 'Veloria'), 0) AS BIGINT) AS parts_sum,
       CAST(COALESCE(SUM(n) FILTER (WHERE state = 'Veloria'), 0) AS BIGINT) AS reported_total,
       COUNT(*) FILTER (WHERE n IS NULL) AS unreadable,
       COALESCE(SUM(n) FILTER (WHERE state IS DISTINCT FROM 'Veloria'), 0)
         = COALESCE(SUM(n) FILTER (WHERE state = 'Veloria'), 0) AS matches
FROM p GROUP BY date
