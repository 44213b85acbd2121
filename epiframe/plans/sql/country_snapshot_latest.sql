-- Country snapshot from current rows, with attributes and latest coverage (0 if none).
SELECT s.country, s.continent, r.region, r.income_group, r.population_2020, r.median_age, r.gdp_per_capita_usd,
       r.healthcare_index, s.confirmed AS total_confirmed, s.deaths AS total_deaths, s.recovered AS total_recovered,
       s.active_estimated AS active_cases,
       ROUND(s.case_fatality_rate, 3)::DECIMAL(28,3) AS cfr_pct, ROUND(s.recovery_rate, 1)::DECIMAL(28,1) AS recovery_rate_pct,
       ROUND(s.cases_per_million, 0)::DECIMAL(28,0) AS cases_per_million,
       ROUND(s.deaths_per_million, 0)::DECIMAL(28,0) AS deaths_per_million,
       (CASE WHEN v.country IS NULL THEN 0 ELSE v.fully_vax_pct END)::DECIMAL(28,1) AS fully_vaccinated_pct
FROM latest_country_state s JOIN country_ref r ON s.country = r.country
LEFT JOIN vaccination_coverage v ON s.country = v.country
ORDER BY s.confirmed DESC NULLS LAST, s.country
