-- Sample Pearson correlation of healthcare index and peak deaths per million.
WITH p AS (
    SELECT CAST(healthcare_index AS DOUBLE) AS x, CAST(deaths_per_million AS DOUBLE) AS y FROM healthcare_outcomes
    WHERE healthcare_index IS NOT NULL AND deaths_per_million IS NOT NULL
)
SELECT COUNT(*)::BIGINT AS n,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p
