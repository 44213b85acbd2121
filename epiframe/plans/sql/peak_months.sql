-- Top three months per continent by summed new cases, ties kept.
WITH m AS (
    SELECT continent, CAST(date_trunc('month', report_date) AS DATE) AS month, SUM(new_cases)::BIGINT AS new_cases
    FROM clean_cases GROUP BY 1, 2
), r AS (
    SELECT *, RANK() OVER (PARTITION BY continent ORDER BY new_cases DESC NULLS LAST) AS rk FROM m
)
SELECT continent, month, new_cases FROM r WHERE rk <= 3 ORDER BY continent NULLS LAST, rk, month
