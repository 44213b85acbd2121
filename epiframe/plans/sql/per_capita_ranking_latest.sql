-- Highest current cases per million.
SELECT country, continent, ROUND(cases_per_million, 0)::DECIMAL(28,0) AS cases_per_million,
       ROUND(deaths_per_million, 0)::DECIMAL(28,0) AS deaths_per_million
FROM latest_country_state ORDER BY latest_country_state.cases_per_million DESC NULLS LAST, country LIMIT 15
