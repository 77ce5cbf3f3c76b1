-- Previous visit per donor over the raw rows, ordered by date (same-day ties by birth year, nulls first).
SELECT donor_id, visit_date, birth_date,
       prev AS previous_visit_date,
       CAST(visit_date - prev AS INT) AS days_between_visits,
       CAST(year(prev) AS INT) AS previous_visit_year,
       CAST(year(visit_date) - year(prev) AS INT) AS years_between_visits
FROM (SELECT *,
             CASE WHEN donor_id IS NULL THEN NULL
                  ELSE LAG(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date, birth_date NULLS FIRST)
             END AS prev
      FROM visits)
