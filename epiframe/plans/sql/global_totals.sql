-- Headline totals from each country's latest date, national rows only.
WITH latest AS (
    SELECT country, MAX(report_date) AS d FROM clean_cases WHERE country IS NOT NULL GROUP BY country
), kept AS (
    SELECT c.* FROM clean_cases c JOIN latest l ON c.country = l.country AND c.report_date = l.d
    WHERE c.province_state = 'All'
), s AS (
    SELECT COUNT(DISTINCT country)::BIGINT AS countries_affected, SUM(confirmed)::BIGINT AS global_confirmed,
           SUM(deaths)::BIGINT AS global_deaths, SUM(recovered)::BIGINT AS global_recovered FROM kept
)
SELECT countries_affected, global_confirmed, global_deaths, global_recovered,
       CASE WHEN global_confirmed = 0 THEN NULL
            ELSE (CAST(sign(global_deaths) * sign(global_confirmed)
                  * ((2 * abs(CAST(global_deaths AS HUGEINT)) * 100000 + abs(global_confirmed)) // (2 * abs(CAST(global_confirmed AS HUGEINT))))
                  AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS global_cfr_pct
FROM s
