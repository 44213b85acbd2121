-- Peak figures per country and feed continent with attributes and latest coverage (0 if none).
WITH p AS (
    SELECT country, continent, MAX(confirmed) AS total_confirmed, MAX(deaths) AS total_deaths,
           MAX(recovered) AS total_recovered, MAX(active_estimated) AS active_cases,
           MAX(case_fatality_rate) AS cfr, MAX(recovery_rate) AS rr, MAX(cases_per_million) AS cpm,
           MAX(deaths_per_million) AS dpm
    FROM clean_cases GROUP BY country, continent
)
SELECT p.country, p.continent, r.region, r.income_group, r.population_2020, r.median_age, r.gdp_per_capita_usd,
       r.healthcare_index, p.total_confirmed, p.total_deaths, p.total_recovered, p.active_cases,
       ROUND(p.cfr, 3)::DECIMAL(28,3) AS cfr_pct, ROUND(p.rr, 1)::DECIMAL(28,1) AS recovery_rate_pct,
       ROUND(p.cpm, 0)::DECIMAL(28,0) AS cases_per_million, ROUND(p.dpm, 0)::DECIMAL(28,0) AS deaths_per_million,
       (CASE WHEN v.country IS NULL THEN 0 ELSE v.fully_vax_pct END)::DECIMAL(28,1) AS fully_vaccinated_pct
FROM p JOIN country_ref r ON p.country = r.country
LEFT JOIN vaccination_coverage v ON p.country = v.country
ORDER BY p.total_confirmed DESC NULLS LAST, p.country
