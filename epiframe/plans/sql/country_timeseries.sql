-- National rows per country and date with active cases.
SELECT report_date, country, continent, confirmed, deaths, new_cases, new_deaths, case_fatality_rate,
       cases_per_million, deaths_per_million, active_estimated
FROM clean_cases WHERE province_state = 'All' ORDER BY country, report_date
