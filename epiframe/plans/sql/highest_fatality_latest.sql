-- Highest current fatality rates among countries with at least 100,000 current confirmed.
SELECT country, continent, confirmed, deaths, ROUND(case_fatality_rate, 3)::DECIMAL(28,3) AS cfr_pct
FROM latest_country_state WHERE confirmed >= 100000
ORDER BY case_fatality_rate DESC NULLS LAST, country LIMIT 15
