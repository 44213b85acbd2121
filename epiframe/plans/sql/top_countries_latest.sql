-- Ten countries with the most current confirmed cases.
WITH t AS (SELECT * FROM latest_country_state ORDER BY confirmed DESC NULLS LAST, country LIMIT 10)
SELECT RANK() OVER (ORDER BY confirmed DESC NULLS LAST)::BIGINT AS "rank", country, continent,
       confirmed AS total_confirmed, deaths AS total_deaths, ROUND(case_fatality_rate, 2)::DECIMAL(28,2) AS cfr_pct,
       ROUND(cases_per_million, 0)::DECIMAL(28,0) AS cases_per_million
FROM t ORDER BY 1, country
