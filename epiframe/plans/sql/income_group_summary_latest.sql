-- Per income group sums and per-country means of current rows.
SELECT r.income_group, COUNT(*)::BIGINT AS countries, SUM(s.confirmed)::BIGINT AS total_confirmed,
       CASE WHEN COUNT(s.case_fatality_rate) > 0 THEN (CAST(sign(SUM(CAST(s.case_fatality_rate * 10000 AS HUGEINT)))
            * ((2 * abs(SUM(CAST(s.case_fatality_rate * 10000 AS HUGEINT))) * 1000 + COUNT(s.case_fatality_rate) * 10000)
               // (2 * COUNT(s.case_fatality_rate) * 10000)) AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS avg_cfr,
       ROUND(AVG(r.healthcare_index), 1) AS avg_healthcare_index
FROM latest_country_state s JOIN country_ref r ON s.country = r.country
GROUP BY r.income_group ORDER BY total_confirmed DESC NULLS LAST, r.income_group NULLS LAST
