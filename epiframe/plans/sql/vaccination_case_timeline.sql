-- Each vaccination row beside the same day's national case figures.
WITH v AS (
    SELECT v.vax_date, v.country, v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations,
           CASE WHEN c.population_2020 <> 0 THEN (CAST(sign(v.people_fully_vaccinated) * sign(c.population_2020)
                * ((2 * abs(CAST(v.people_fully_vaccinated AS HUGEINT)) * 10000 + abs(c.population_2020)) // (2 * abs(CAST(c.population_2020 AS HUGEINT))))
                AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS fully_vax_pct
    FROM clean_vaccinations v JOIN country_ref c ON v.country = c.country
)
SELECT v.vax_date AS report_date, v.country, v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations,
       v.fully_vax_pct, k.new_cases, k.new_deaths, k.case_fatality_rate
FROM v LEFT JOIN clean_cases k
  ON k.country = v.country AND k.report_date = v.vax_date AND k.province_state = 'All'
ORDER BY v.country, v.vax_date
