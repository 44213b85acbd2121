-- Ten countries with the most confirmed cases, by peak values.
WITH p AS (
    SELECT country, continent, MAX(confirmed) AS total_confirmed, MAX(deaths) AS total_deaths,
           MAX(case_fatality_rate) AS cfr, MAX(cases_per_million) AS cpm
    FROM clean_cases GROUP BY country, continent
), t AS (
    SELECT * FROM p ORDER BY total_confirmed DESC NULLS LAST, country ASC NULLS LAST, continent ASC NULLS LAST LIMIT 10
)
SELECT RANK() OVER (ORDER BY total_confirmed DESC NULLS LAST)::BIGINT AS "rank", country, continent,
       total_confirmed, total_deaths, ROUND(cfr, 2)::DECIMAL(28,2) AS cfr_pct,
       ROUND(cpm, 0)::DECIMAL(28,0) AS cases_per_million
FROM t ORDER BY 1, country NULLS LAST, continent NULLS LAST
