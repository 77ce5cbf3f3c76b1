-- Distinct state texts of donations_state, null included.
SELECT DISTINCT state AS value FROM donations_state
