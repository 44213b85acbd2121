-- Post-cleaning validation summary in one row.
SELECT (SELECT COUNT(*) FROM case_reports)::BIGINT AS raw_rows,
       COUNT(*)::BIGINT AS clean_rows,
       COUNT(*) FILTER (WHERE deaths > confirmed)::BIGINT AS impossible_rows,
       MIN(report_date) AS earliest, MAX(report_date) AS latest,
       COUNT(DISTINCT country)::BIGINT AS n_countries
FROM clean_cases
