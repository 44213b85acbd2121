-- Peak confirmed and fatality rate beside latest full coverage.
WITH p AS (
    SELECT country, MAX(confirmed) AS confirmed, MAX(case_fatality_rate) AS cfr
    FROM clean_cases WHERE country IS NOT NULL GROUP BY country
)
SELECT p.country, p.confirmed, ROUND(p.cfr, 3)::DECIMAL(28,3) AS cfr_pct, v.fully_vax_pct
FROM p JOIN vaccination_coverage v ON p.country = v.country
ORDER BY p.confirmed DESC NULLS LAST, p.country
