-- Current confirmed and fatality rate beside latest full coverage.
SELECT s.country, s.confirmed, ROUND(s.case_fatality_rate, 3)::DECIMAL(28,3) AS cfr_pct, v.fully_vax_pct
FROM latest_country_state s JOIN vaccination_coverage v ON s.country = v.country
ORDER BY s.confirmed DESC NULLS LAST, s.country
