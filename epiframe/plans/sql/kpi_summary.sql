-- Four headline figures over the country snapshot rows.
WITH s AS (
    SELECT SUM(total_confirmed)::BIGINT AS total_cases, SUM(total_deaths)::BIGINT AS total_deaths,
           SUM(CAST(fully_vaccinated_pct * 10 AS HUGEINT) * population_2020)
               FILTER (WHERE fully_vaccinated_pct IS NOT NULL AND population_2020 IS NOT NULL) AS w,
           SUM(CAST(population_2020 AS HUGEINT))
               FILTER (WHERE fully_vaccinated_pct IS NOT NULL AND population_2020 IS NOT NULL) AS p
    FROM country_snapshot
)
SELECT total_cases, total_deaths,
       CASE WHEN p <> 0 THEN (CAST(sign(w) * sign(p) * ((2 * abs(w) + abs(p)) // (2 * abs(p)))
                                   AS DECIMAL(38,0)) / 10)::DECIMAL(28,1) END AS vaccination_pct,
       CASE WHEN total_cases = 0 THEN NULL
            ELSE (CAST(sign(total_deaths) * sign(total_cases)
                  * ((2 * abs(CAST(total_deaths AS HUGEINT)) * 100000 + abs(total_cases)) // (2 * abs(CAST(total_cases AS HUGEINT))))
                  AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS cfr_pct
FROM s
