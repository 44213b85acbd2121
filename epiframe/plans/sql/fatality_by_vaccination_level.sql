-- Deaths per new case at each level of vaccination coverage reached by then, within each income group.
WITH levels AS (
    SELECT country, bool_or(coalesce(province_state IN ('All', ''), false)) AS has_national
    FROM clean_cases WHERE country IS NOT NULL GROUP BY country
), rows_at_level AS (
    SELECT c.country, c.report_date, c.new_cases, c.new_deaths, r.income_group, r.population_2020
    FROM clean_cases c JOIN levels l ON l.country = c.country
    JOIN country_ref r ON r.country = c.country AND r.population_2020 > 0
    WHERE c.province_state IN ('All', '') OR NOT l.has_national
), reached AS (
    SELECT d.country, d.report_date, max(v.people_fully_vaccinated) AS highest
    FROM (SELECT DISTINCT country, report_date FROM rows_at_level) d
    JOIN clean_vaccinations v ON v.country = d.country AND v.vax_date <= d.report_date
    GROUP BY ALL
), banded AS (
    SELECT r.*, CASE WHEN h.highest IS NOT NULL THEN
        CAST(least(greatest(CAST(h.highest AS HUGEINT) * 100 // r.population_2020 // 10 * 10, 0), 100) AS INTEGER) END AS coverage_band
    FROM rows_at_level r LEFT JOIN reached h ON h.country = r.country AND h.report_date = r.report_date
), summed AS (
    SELECT income_group, coverage_band, count(DISTINCT country) AS countries,
           CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
    FROM banded GROUP BY ALL
)
SELECT *, CASE WHEN new_cases <> 0 THEN (CAST(sign(new_deaths) * sign(new_cases)
    * ((2 * abs(CAST(new_deaths AS HUGEINT)) * 100000 + abs(new_cases)) // (2 * abs(CAST(new_cases AS HUGEINT))))
    AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS cfr_pct
FROM summed
