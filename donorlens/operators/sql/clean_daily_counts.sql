-- The agreed donations and new donors per place and day, over all four count tables.
WITH rows_ AS (
  SELECT 'state' AS kind, state AS place, date, daily AS donations, NULL::BIGINT AS new_donors FROM donations_state
  UNION ALL SELECT 'state', state, date, NULL, CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(trim(total) AS BIGINT) END FROM newdonors_state
  UNION ALL SELECT 'facility', hospital, date, daily, NULL FROM donations_facility
  UNION ALL SELECT 'facility', hospital, date, NULL, total FROM newdonors_facility),
named AS (SELECT * REPLACE (regexp_replace(place, '^\s+|\s+$', '', 'g') AS place) FROM rows_)
SELECT CASE WHEN kind = 'state' AND place = 'Veloria' THEN 'national' ELSE kind END AS level, place, date,
       CASE WHEN COUNT(DISTINCT donations) = 1 THEN MAX(donations) END AS donations,
       CASE WHEN COUNT(DISTINCT new_donors) = 1 THEN MAX(new_donors) END AS new_donors
FROM named GROUP BY ALL
