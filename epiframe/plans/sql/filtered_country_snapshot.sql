-- Country snapshot over clean rows of Asian countries (by the dimension) in 2021, coverage within 2021.
WITH fc AS (
    SELECT * FROM clean_cases
    WHERE report_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
      AND country IN (SELECT country FROM country_ref WHERE continent = 'Asia')
), fv AS (
    SELECT * FROM clean_vaccinations
    WHERE vax_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
      AND country IN (SELECT country FROM country_ref WHERE continent = 'Asia')
), latest AS (
    SELECT country, MAX(vax_date) AS d FROM fv WHERE country IS NOT NULL GROUP BY country
), cov AS (
    SELECT v.country,
           CASE WHEN r.population_2020 <> 0 THEN (CAST(sign(v.people_fully_vaccinated) * sign(r.population_2020)
                * ((2 * abs(CAST(v.people_fully_vaccinated AS HUGEINT)) * 1000 + abs(r.population_2020)) // (2 * abs(CAST(r.population_2020 AS HUGEINT))))
                AS DECIMAL(38,0)) / 10)::DECIMAL(28,1) END AS fully_vax_pct
    FROM fv v JOIN latest l ON v.country = l.country AND v.vax_date = l.d JOIN country_ref r ON v.country = r.country
), p AS (
    SELECT country, continent, MAX(confirmed) AS total_confirmed, MAX(deaths) AS total_deaths,
           MAX(recovered) AS total_recovered, MAX(active_estimated) AS active_cases,
           MAX(case_fatality_rate) AS cfr, MAX(recovery_rate) AS rr, MAX(cases_per_million) AS cpm,
           MAX(deaths_per_million) AS dpm
    FROM fc GROUP BY country, continent
)
SELECT p.country, p.continent, r.region, r.income_group, r.population_2020, r.median_age, r.gdp_per_capita_usd,
       r.healthcare_index, p.total_confirmed, p.total_deaths, p.total_recovered, p.active_cases,
       ROUND(p.cfr, 3)::DECIMAL(28,3) AS cfr_pct, ROUND(p.rr, 1)::DECIMAL(28,1) AS recovery_rate_pct,
       ROUND(p.cpm, 0)::DECIMAL(28,0) AS cases_per_million, ROUND(p.dpm, 0)::DECIMAL(28,0) AS deaths_per_million,
       (CASE WHEN c.country IS NULL THEN 0 ELSE c.fully_vax_pct END)::DECIMAL(28,1) AS fully_vaccinated_pct
FROM p JOIN country_ref r ON p.country = r.country
LEFT JOIN cov c ON p.country = c.country
ORDER BY p.total_confirmed DESC NULLS LAST, p.country
