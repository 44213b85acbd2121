-- Per continent: distinct countries, largest single figures, row means.
SELECT continent, COUNT(DISTINCT country)::BIGINT AS countries,
       MAX(confirmed) AS total_confirmed, MAX(deaths) AS total_deaths,
       CASE WHEN COUNT(case_fatality_rate) > 0 THEN (CAST(sign(SUM(CAST(case_fatality_rate * 10000 AS HUGEINT)))
            * ((2 * abs(SUM(CAST(case_fatality_rate * 10000 AS HUGEINT))) * 1000 + COUNT(case_fatality_rate) * 10000)
               // (2 * COUNT(case_fatality_rate) * 10000)) AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS avg_cfr,
       CASE WHEN COUNT(cases_per_million) > 0 THEN (CAST(sign(SUM(CAST(cases_per_million * 100 AS HUGEINT)))
            * ((2 * abs(SUM(CAST(cases_per_million * 100 AS HUGEINT))) + COUNT(cases_per_million) * 100)
               // (2 * COUNT(cases_per_million) * 100)) AS DECIMAL(38,0)))::DECIMAL(28,0) END AS avg_cases_per_million
FROM clean_cases GROUP BY continent
ORDER BY total_confirmed DESC NULLS LAST, continent NULLS LAST
