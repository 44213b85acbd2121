-- Highest peak fatality rates among countries with at least 100,000 confirmed.
WITH p AS (
    SELECT country, continent, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, MAX(case_fatality_rate) AS cfr
    FROM clean_cases GROUP BY country, continent
)
SELECT country, continent, confirmed, deaths, ROUND(cfr, 3)::DECIMAL(28,3) AS cfr_pct
FROM p WHERE confirmed >= 100000
ORDER BY cfr DESC NULLS LAST, country ASC NULLS LAST, continent ASC NULLS LAST LIMIT 15
