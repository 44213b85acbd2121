-- Raw keys delivered more than once.
SELECT "date", country, province_state, COUNT(*)::BIGINT AS dupes
FROM case_reports GROUP BY "date", country, province_state HAVING COUNT(*) > 1
