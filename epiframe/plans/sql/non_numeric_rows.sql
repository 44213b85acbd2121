-- Raw rows whose confirmed or deaths does not start with an ASCII digit.
SELECT "date", country, confirmed, deaths FROM case_reports
WHERE (confirmed IS NOT NULL AND NOT regexp_matches(confirmed, '^[0-9]'))
   OR (deaths IS NOT NULL AND NOT regexp_matches(deaths, '^[0-9]'))
