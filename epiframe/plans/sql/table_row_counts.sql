-- Row count of each raw input.
SELECT 'case_reports' AS tbl, COUNT(*)::BIGINT AS row_count FROM case_reports
UNION ALL SELECT 'vaccination_reports', COUNT(*)::BIGINT FROM vaccination_reports
UNION ALL SELECT 'country_ref', COUNT(*)::BIGINT FROM country_ref
