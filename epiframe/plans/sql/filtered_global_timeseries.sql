-- Global trend over clean rows of Asian countries (by the dimension) reported in 2021.
WITH f AS (
    SELECT c.* FROM clean_cases c
    WHERE c.report_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
      AND c.country IN (SELECT country FROM country_ref WHERE continent = 'Asia')
), pc AS (
    SELECT report_date, country, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths,
           SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths
    FROM f GROUP BY report_date, country
)
SELECT report_date, SUM(new_cases)::BIGINT AS daily_new_cases, SUM(new_deaths)::BIGINT AS daily_new_deaths,
       SUM(confirmed)::BIGINT AS total_confirmed, SUM(deaths)::BIGINT AS total_deaths
FROM pc GROUP BY report_date ORDER BY report_date
