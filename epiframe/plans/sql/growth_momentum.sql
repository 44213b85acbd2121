-- Percent change of new cases between the first two quarters of 2022.
WITH s AS (
    SELECT country,
           coalesce(SUM(new_cases) FILTER (WHERE report_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'), 0)::BIGINT AS q1_2022,
           coalesce(SUM(new_cases) FILTER (WHERE report_date BETWEEN DATE '2022-04-01' AND DATE '2022-06-30'), 0)::BIGINT AS q2_2022
    FROM clean_cases WHERE country IS NOT NULL GROUP BY country
)
SELECT country, q1_2022, q2_2022, q2_2022 - q1_2022 AS change,
       (CAST(sign(q2_2022 - q1_2022)
             * ((2 * abs(CAST(q2_2022 - q1_2022 AS HUGEINT)) * 1000 + q1_2022) // (2 * CAST(q1_2022 AS HUGEINT)))
             AS DECIMAL(38,0)) / 10)::DECIMAL(28,1) AS pct_change
FROM s WHERE q1_2022 > 0
ORDER BY pct_change DESC, country LIMIT 15
