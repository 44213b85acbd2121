-- National rows per country and date.
SELECT report_date, country, continent, confirmed, deaths, new_cases, new_deaths, cases_per_million,
       deaths_per_million, case_fatality_rate, recovery_rate
FROM clean_cases WHERE province_state = 'All' ORDER BY country, report_date
