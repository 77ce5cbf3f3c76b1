-- Per date: sum of non-national rows against the national row.
SELECT date,
       CAST(COALESCE(SUM(daily) FILTER (WHERE state IS DISTINCT FROM 'Veloria'), 0) AS BIGINT) AS parts_sum,
       CAST(COALESCE(SUM(daily) FILTER (WHERE state = 'Veloria'), 0) AS BIGINT) AS reported_total,
       COALESCE(SUM(daily) FILTER (WHERE state IS DISTINCT FROM 'Veloria'), 0)
         = COALESCE(SUM(daily) FILTER (WHERE state = 'Veloria'), 0) AS matches
FROM donations_state GROUP BY date
