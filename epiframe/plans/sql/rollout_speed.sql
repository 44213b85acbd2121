-- Days from first vaccination report to first reaching 50% one-dose coverage.
WITH j AS (
    SELECT v.country, v.vax_date,
           CASE WHEN c.population_2020 <> 0 THEN (CAST(sign(v.people_vaccinated) * sign(c.population_2020)
                * ((2 * abs(CAST(v.people_vaccinated AS HUGEINT)) * 10000 + abs(c.population_2020)) // (2 * abs(CAST(c.population_2020 AS HUGEINT))))
                AS DECIMAL(38,0)) / 100)::DECIMAL(28,2) END AS pct
    FROM clean_vaccinations v JOIN country_ref c ON v.country = c.country
), g AS (
    SELECT country, MIN(vax_date) AS first_vax_date, MIN(vax_date) FILTER (WHERE pct >= 50) AS date_reached_50pct
    FROM j GROUP BY country
)
SELECT country, first_vax_date, date_reached_50pct,
       CAST(date_diff('day', first_vax_date, date_reached_50pct) AS BIGINT) AS days_to_50pct
FROM g ORDER BY days_to_50pct ASC NULLS LAST, country
