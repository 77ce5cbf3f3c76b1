-- Null values per column of the visit log.
SELECT 'donor_id' AS column_name, COUNT(*) FILTER (WHERE donor_id IS NULL) AS null_count FROM visits
UNION ALL SELECT 'visit_date', COUNT(*) FILTER (WHERE visit_date IS NULL) FROM visits
UNION ALL SELECT 'birth_date', COUNT(*) FILTER (WHERE birth_date IS NULL) FROM visits
