-- Highest peak cases per million.
WITH p AS (
    SELECT country, continent, MAX(cases_per_million) AS cpm, MAX(deaths_per_million) AS dpm
    FROM clean_cases GROUP BY country, continent
)
SELECT country, continent, ROUND(cpm, 0)::DECIMAL(28,0) AS cases_per_million,
       ROUND(dpm, 0)::DECIMAL(28,0) AS deaths_per_million
FROM p ORDER BY cpm DESC NULLS LAST, country ASC NULLS LAST, continent ASC NULLS LAST LIMIT 15
