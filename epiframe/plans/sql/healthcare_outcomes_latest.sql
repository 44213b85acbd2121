-- Current mortality and case rates beside country attributes.
SELECT s.country, r.continent, r.income_group, r.healthcare_index, r.gdp_per_capita_usd,
       s.deaths_per_million, s.cases_per_million, s.case_fatality_rate AS cfr
FROM latest_country_state s JOIN country_ref r ON s.country = r.country
ORDER BY s.deaths_per_million DESC NULLS LAST, s.country
