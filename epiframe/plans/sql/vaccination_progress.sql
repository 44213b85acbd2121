-- Every vaccination row with attributes and three coverage rates.
SELECT v.vax_date, v.country, r.continent, r.region, r.income_group, r.population_2020, v.total_vaccinations,
       v.people_vaccinated, v.people_fully_vaccinated, v.boosters, v.daily_vaccinations,
       CASE WHEN r.population_2020 <> 0 THEN (CAST(sign(v.people_vaccinated) * sign(r.population_2020)
            * ((2 * abs(CAST(v.people_vaccinated AS HUGEINT)) * 10000 + abs(r.population_2020)) // (2 * abs(CAST(r.population_2020 AS HUGEINT))))
            AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS pct_at_least_one_dose,
       CASE WHEN r.population_2020 <> 0 THEN (CAST(sign(v.people_fully_vaccinated) * sign(r.population_2020)
            * ((2 * abs(CAST(v.people_fully_vaccinated AS HUGEINT)) * 10000 + abs(r.population_2020)) // (2 * abs(CAST(r.population_2020 AS HUGEINT))))
            AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS pct_fully_vaccinated,
       CASE WHEN r.population_2020 <> 0 THEN (CAST(sign(v.boosters) * sign(r.population_2020)
            * ((2 * abs(CAST(v.boosters AS HUGEINT)) * 10000 + abs(r.population_2020)) // (2 * abs(CAST(r.population_2020 AS HUGEINT))))
            AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS pct_boosted,
       v.vaccines_used
FROM clean_vaccinations v JOIN country_ref r ON v.country = r.country
ORDER BY v.country, v.vax_date
