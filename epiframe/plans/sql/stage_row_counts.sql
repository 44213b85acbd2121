-- Raw and clean case row counts.
SELECT 'raw' AS stage, COUNT(*)::BIGINT AS "rows" FROM case_reports
UNION ALL SELECT 'clean', COUNT(*)::BIGINT FROM clean_cases
