-- Runs of calendar days with no case report between two report dates of a country.
WITH d AS (
    SELECT DISTINCT country, report_date FROM clean_cases WHERE country IS NOT NULL
), s AS (
    SELECT country, report_date, LAG(report_date) OVER (PARTITION BY country ORDER BY report_date) AS prev_date
    FROM d
)
SELECT country, prev_date + 1 AS gap_start, report_date - 1 AS gap_end,
       (report_date - prev_date - 1)::BIGINT AS missing_days
FROM s
WHERE prev_date IS NOT NULL AND report_date - prev_date > 1
