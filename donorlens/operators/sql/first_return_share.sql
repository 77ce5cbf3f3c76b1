-- Donors with a visit on a later day within 365 * h days of their first visit.
WITH first AS (SELECT donor_id, MIN(visit_date) AS f FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id),
second AS (
  SELECT fi.donor_id, fi.f, MIN(v.visit_date) FILTER (WHERE v.visit_date > fi.f) AS s
  FROM first fi JOIN visits v ON v.donor_id = fi.donor_id GROUP BY fi.donor_id, fi.f),
horizons AS (SELECT * FROM (VALUES (1), (2), (3)) AS t(h))
SELECT CAST(h AS INT) AS horizon_years,
       COUNT(*) FILTER (WHERE s <= f + 365 * h) AS returned,
       COUNT(*) AS donors,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE s <= f + 365 * h) / NULLIF(COUNT(*), 0) AS pct
FROM horizons, second GROUP BY h
