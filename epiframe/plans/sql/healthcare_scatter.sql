-- Healthcare outcomes with age, density and distinct latest coverage (0 if none).
SELECT h.country, h.continent, h.income_group, h.healthcare_index, h.gdp_per_capita_usd, r.median_age,
       r.population_density, h.deaths_per_million, h.cases_per_million, h.cfr,
       (CASE WHEN v.country IS NULL THEN 0 ELSE v.fully_vax_pct END)::DECIMAL(28,1) AS fully_vaccinated_pct
FROM healthcare_outcomes h JOIN country_ref r ON h.country = r.country
LEFT JOIN (SELECT DISTINCT country, fully_vax_pct FROM vaccination_coverage) v ON h.country = v.country
ORDER BY h.deaths_per_million DESC NULLS LAST, h.country
