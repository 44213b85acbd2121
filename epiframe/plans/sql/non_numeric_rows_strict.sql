-- Raw rows whose confirmed or deaths is not made only of ASCII digits.
SELECT "date", country, confirmed, deaths FROM case_reports
WHERE (confirmed IS NOT NULL AND NOT regexp_full_match(confirmed, '[0-9]+'))
   OR (deaths IS NOT NULL AND NOT regexp_full_match(deaths, '[0-9]+'))
