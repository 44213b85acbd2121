-- Per date: summed flows and the sum of each country's largest stock.
WITH pc AS (
    SELECT report_date, country, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths,
           SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths
    FROM clean_cases GROUP BY report_date, country
)
SELECT report_date, SUM(new_cases)::BIGINT AS daily_new_cases, SUM(new_deaths)::BIGINT AS daily_new_deaths,
       SUM(confirmed)::BIGINT AS total_confirmed, SUM(deaths)::BIGINT AS total_deaths
FROM pc GROUP BY report_date ORDER BY report_date
