-- Each vaccination row beside the national case rows of the latest date up to its own.
WITH v AS (
    SELECT v.vax_date, v.country, v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations,
           CASE WHEN c.population_2020 <> 0 THEN (CAST(sign(v.people_fully_vaccinated) * sign(c.population_2020)
                * ((2 * abs(CAST(v.people_fully_vaccinated AS HUGEINT)) * 10000 + abs(c.population_2020)) // (2 * abs(CAST(c.population_2020 AS HUGEINT))))
                AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS fully_vax_pct
    FROM clean_vaccinations v JOIN country_ref c ON v.country = c.country
), national AS (
    SELECT * FROM clean_cases WHERE province_state = 'All'
), latest AS (
    SELECT v.vax_date, v.country, max(n.report_date) AS case_date
    FROM (SELECT DISTINCT vax_date, country FROM v) v JOIN national n ON n.country = v.country AND n.report_date <= v.vax_date
    GROUP BY ALL
)
SELECT v.vax_date AS report_date, v.country, v.total_vaccinations, v.people_fully_vaccinated, v.daily_vaccinations,
       v.fully_vax_pct, l.case_date, n.new_cases, n.new_deaths, n.case_fatality_rate
FROM v LEFT JOIN latest l ON l.vax_date = v.vax_date AND l.country = v.country
LEFT JOIN national n ON n.country = l.country AND n.report_date = l.case_date
