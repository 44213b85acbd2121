-- Per income group: countries, sum of distinct confirmed, row-weighted means.
WITH j AS (
    SELECT c.*, r.income_group, r.healthcare_index FROM clean_cases c JOIN country_ref r ON c.country = r.country
), dc AS (
    SELECT income_group, SUM(confirmed)::BIGINT AS total_confirmed
    FROM (SELECT DISTINCT income_group, confirmed FROM j WHERE confirmed IS NOT NULL) GROUP BY income_group
), g AS (
    SELECT income_group, COUNT(DISTINCT country)::BIGINT AS countries,
           CASE WHEN COUNT(case_fatality_rate) > 0 THEN (CAST(sign(SUM(CAST(case_fatality_rate * 10000 AS HUGEINT)))
                * ((2 * abs(SUM(CAST(case_fatality_rate * 10000 AS HUGEINT))) * 1000 + COUNT(case_fatality_rate) * 10000)
                   // (2 * COUNT(case_fatality_rate) * 10000)) AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS avg_cfr,
           ROUND(AVG(healthcare_index), 1) AS avg_healthcare_index
    FROM j GROUP BY income_group
)
SELECT g.income_group, g.countries, dc.total_confirmed, g.avg_cfr, g.avg_healthcare_index
FROM g LEFT JOIN dc ON g.income_group IS NOT DISTINCT FROM dc.income_group
ORDER BY total_confirmed DESC NULLS LAST, g.income_group NULLS LAST
