-- Latest full coverage against the 70% target.
SELECT country, fully_vax_pct, (fully_vax_pct - 70)::DECIMAL(28,1) AS gap_pct, fully_vax_pct >= 70 AS meets_target
FROM vaccination_coverage ORDER BY fully_vax_pct DESC NULLS LAST, country
