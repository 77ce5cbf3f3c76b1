WITH days AS (SELECT DISTINCT donor_id, visit_date FROM visits WHERE donor_id <> '0000000000000000'),
waits AS (
  SELECT visit_date = min(visit_date) OVER (PARTITION BY donor_id) AS after_first,
    lead(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS next_day,
    coalesce(next_day, (SELECT max(visit_date) FROM visits)) - visit_date AS wait
  FROM days
),
longest AS (SELECT after_first, max(wait) AS last_day FROM waits GROUP BY after_first),
grid AS (SELECT after_first, CAST(unnest(range(1, last_day + 1)) AS INTEGER) AS days FROM longest),
risks AS (
  SELECT g.after_first, g.days, count(*) AS at_risk, count(*) FILTER (w.wait = g.days AND w.next_day IS NOT NULL) AS returned
  FROM grid g JOIN (SELECT after_first, wait, next_day FROM waits) w ON w.after_first = g.after_first AND w.wait >= g.days
  GROUP BY g.after_first, g.days
)
SELECT after_first, days, at_risk, returned,
  1 - product(1 - returned / at_risk) OVER (PARTITION BY after_first ORDER BY days) AS chance
FROM risks
