-- One current row per country: latest date's national rows, else all its rows that date.
WITH latest AS (
    SELECT country, MAX(report_date) AS d FROM clean_cases WHERE country IS NOT NULL GROUP BY country
), day_rows AS (
    SELECT c.* FROM clean_cases c JOIN latest l ON c.country = l.country AND c.report_date = l.d
), has_nat AS (
    SELECT country, bool_or(province_state = 'All') AS nat FROM day_rows GROUP BY country
), used AS (
    SELECT r.* FROM day_rows r JOIN has_nat h ON r.country = h.country
    WHERE NOT h.nat OR r.province_state = 'All'
), s AS (
    SELECT country, MAX(report_date) AS report_date, MIN(continent) AS continent,
           SUM(confirmed)::BIGINT AS confirmed, SUM(deaths)::BIGINT AS deaths, SUM(recovered)::BIGINT AS recovered,
           SUM(new_cases)::BIGINT AS new_cases, SUM(new_deaths)::BIGINT AS new_deaths, MAX(population) AS population
    FROM used GROUP BY country
)
SELECT country, report_date, continent, confirmed, deaths, recovered, new_cases, new_deaths, population,
       CASE WHEN confirmed = 0 THEN CAST(0 AS DECIMAL(28,4))
            ELSE CAST(sign(deaths) * sign(confirmed)
                      * ((2 * abs(CAST(deaths AS HUGEINT)) * 1000000 + abs(confirmed)) // (2 * abs(CAST(confirmed AS HUGEINT))))
                      AS DECIMAL(38,0)) / 10000 END::DECIMAL(28,4) AS case_fatality_rate,
       CASE WHEN confirmed = 0 THEN CAST(0 AS DECIMAL(28,4))
            ELSE CAST(sign(recovered) * sign(confirmed)
                      * ((2 * abs(CAST(recovered AS HUGEINT)) * 1000000 + abs(confirmed)) // (2 * abs(CAST(confirmed AS HUGEINT))))
                      AS DECIMAL(38,0)) / 10000 END::DECIMAL(28,4) AS recovery_rate,
       CASE WHEN population = 0 THEN CAST(0 AS DECIMAL(28,2))
            ELSE CAST(sign(confirmed) * sign(population)
                      * ((2 * abs(CAST(confirmed AS HUGEINT)) * 100000000 + abs(population)) // (2 * abs(CAST(population AS HUGEINT))))
                      AS DECIMAL(38,0)) / 100 END::DECIMAL(28,2) AS cases_per_million,
       CASE WHEN population = 0 THEN CAST(0 AS DECIMAL(28,2))
            ELSE CAST(sign(deaths) * sign(population)
                      * ((2 * abs(CAST(deaths AS HUGEINT)) * 100000000 + abs(population)) // (2 * abs(CAST(population AS HUGEINT))))
                      AS DECIMAL(38,0)) / 100 END::DECIMAL(28,2) AS deaths_per_million,
       CASE WHEN confirmed IS NULL OR deaths IS NULL OR recovered IS NULL THEN 0
            ELSE greatest(0, confirmed - deaths - recovered) END AS active_estimated
FROM s
