-- Sample Pearson correlation of latest full coverage and peak fatality rate.
WITH p AS (
    SELECT CAST(fully_vax_pct AS DOUBLE) AS x, CAST(cfr_pct AS DOUBLE) AS y FROM coverage_vs_fatality
    WHERE fully_vax_pct IS NOT NULL AND cfr_pct IS NOT NULL
)
SELECT COUNT(*)::BIGINT AS n,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p
