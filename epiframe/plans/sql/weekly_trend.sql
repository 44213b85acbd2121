-- Weekly new cases and deaths per continent from each country's national rows,
-- or from its provinces if it never reports nationally.
WITH lv AS (
    SELECT country, report_date, province_state IN ('All', '') AS nat, continent, new_cases, new_deaths
    FROM clean_cases WHERE country IS NOT NULL
), hn AS (
    SELECT country, bool_or(nat) AS has_nat FROM lv GROUP BY country
), used AS (
    SELECT l.* FROM lv l JOIN hn h ON l.country = h.country
    WHERE NOT coalesce(h.has_nat, false) OR l.nat
), days AS (
    SELECT country, report_date, MIN(continent) AS continent,
           SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths
    FROM used GROUP BY country, report_date
)
SELECT continent, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       COUNT(DISTINCT country)::BIGINT AS countries_reporting,
       SUM(new_cases)::BIGINT AS weekly_new_cases, SUM(new_deaths)::BIGINT AS weekly_new_deaths
FROM days
GROUP BY continent, CAST(date_trunc('week', report_date) AS DATE)
