-- Peak mortality and case rates per country beside its attributes.
WITH p AS (
    SELECT country, MAX(deaths_per_million) AS deaths_per_million, MAX(cases_per_million) AS cases_per_million,
           MAX(case_fatality_rate) AS cfr
    FROM clean_cases WHERE country IS NOT NULL GROUP BY country
)
SELECT p.country, r.continent, r.income_group, r.healthcare_index, r.gdp_per_capita_usd,
       p.deaths_per_million, p.cases_per_million, p.cfr
FROM p JOIN country_ref r ON p.country = r.country
ORDER BY p.deaths_per_million DESC NULLS LAST, p.country
