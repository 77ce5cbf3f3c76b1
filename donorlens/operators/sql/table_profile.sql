-- Type and null count of every stored column of the five tables.
SELECT 'donations_state' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE date IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'state' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE state IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'daily' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE daily IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'blood_a' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE blood_a IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'blood_b' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE blood_b IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'blood_o' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE blood_o IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'donations_state' AS table_name, 'blood_ab' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE blood_ab IS NULL) AS null_count FROM donations_state
UNION ALL SELECT 'newdonors_state' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE date IS NULL) AS null_count FROM newdonors_state
UNION ALL SELECT 'newdonors_state' AS table_name, 'state' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE state IS NULL) AS null_count FROM newdonors_state
UNION ALL SELECT 'newdonors_state' AS table_name, 'total' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE total IS NULL) AS null_count FROM newdonors_state
UNION ALL SELECT 'donations_facility' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE date IS NULL) AS null_count FROM donations_facility
UNION ALL SELECT 'donations_facility' AS table_name, 'hospital' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE hospital IS NULL) AS null_count FROM donations_facility
UNION ALL SELECT 'donations_facility' AS table_name, 'daily' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE daily IS NULL) AS null_count FROM donations_facility
UNION ALL SELECT 'newdonors_facility' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE date IS NULL) AS null_count FROM newdonors_facility
UNION ALL SELECT 'newdonors_facility' AS table_name, 'hospital' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE hospital IS NULL) AS null_count FROM newdonors_facility
UNION ALL SELECT 'newdonors_facility' AS table_name, 'total' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE total IS NULL) AS null_count FROM newdonors_facility
UNION ALL SELECT 'visits' AS table_name, 'donor_id' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE donor_id IS NULL) AS null_count FROM visits
UNION ALL SELECT 'visits' AS table_name, 'visit_date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE visit_date IS NULL) AS null_count FROM visits
UNION ALL SELECT 'visits' AS table_name, 'birth_date' AS column_name, 'int' AS data_type, COUNT(*) FILTER (WHERE birth_date IS NULL) AS null_count FROM visits
