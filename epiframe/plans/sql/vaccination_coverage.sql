-- Latest vaccination rows per country as shares of the 2020 population.
WITH latest AS (
    SELECT country, MAX(vax_date) AS d FROM clean_vaccinations WHERE country IS NOT NULL GROUP BY country
), rows_ AS (
    SELECT v.* FROM clean_vaccinations v JOIN latest l ON v.country = l.country AND v.vax_date = l.d
)
SELECT r.country, r.total_vaccinations, r.people_vaccinated, r.people_fully_vaccinated, r.boosters, c.population_2020,
       CASE WHEN c.population_2020 <> 0 THEN (CAST(sign(r.people_fully_vaccinated) * sign(c.population_2020)
            * ((2 * abs(CAST(r.people_fully_vaccinated AS HUGEINT)) * 1000 + abs(c.population_2020)) // (2 * abs(CAST(c.population_2020 AS HUGEINT))))
            AS DECIMAL(38,0)) / 10)::DECIMAL(28,1) END AS fully_vax_pct,
       CASE WHEN c.population_2020 <> 0 THEN (CAST(sign(r.people_vaccinated) * sign(c.population_2020)
            * ((2 * abs(CAST(r.people_vaccinated AS HUGEINT)) * 1000 + abs(c.population_2020)) // (2 * abs(CAST(c.population_2020 AS HUGEINT))))
            AS DECIMAL(38,0)) / 10)::DECIMAL(28,1) END AS at_least_one_dose_pct
FROM rows_ r JOIN country_ref c ON r.country = c.country
ORDER BY fully_vax_pct DESC NULLS LAST, r.country
