-- New cases as known some days after each report date, completed by how much was known of settled days by then.
WITH dated AS (
    SELECT *, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS report_date,
           CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS received
    FROM case_reports
    WHERE regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL
), waits AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7, 28]) AS n
), kept AS (
    SELECT n, report_date, trim(new_cases, ' ') AS t, ROW_NUMBER() OVER (
        PARTITION BY n, "date", country, province_state
        ORDER BY confirmed DESC NULLS LAST, deaths ASC NULLS LAST, recovered ASC NULLS LAST,
                 active ASC NULLS LAST, new_cases ASC NULLS LAST, new_deaths ASC NULLS LAST,
                 population ASC NULLS LAST, continent ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
    FROM dated JOIN waits ON received <= report_date + n
), sums AS (
    SELECT n, report_date, sum(CASE WHEN t IS NULL OR t = '' THEN 0
        WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS cases
    FROM kept WHERE rn = 1 GROUP BY ALL
), known AS (
    SELECT d.report_date, w.n, CAST(coalesce(s.cases, 0) AS BIGINT) AS cases
    FROM (SELECT DISTINCT report_date FROM dated) d CROSS JOIN waits w
    LEFT JOIN sums s ON s.report_date = d.report_date AND s.n = w.n
), last AS (
    SELECT max(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS day FROM case_reports
), factors AS (
    SELECT k.report_date, k.n, sum(f.cases)::DOUBLE / nullif(sum(e.cases), 0) AS factor
    FROM known k JOIN known e ON e.n = k.n AND e.report_date <= k.report_date + k.n - 28
    JOIN known f ON f.n = 28 AND f.report_date = e.report_date
    GROUP BY ALL
)
SELECT k.report_date, k.n AS days_since, k.cases AS reported_cases, k.cases * f.factor AS nowcast_cases,
       CASE WHEN k.report_date + 28 <= last.day THEN s.cases END AS settled_cases
FROM known k CROSS JOIN last
LEFT JOIN factors f ON f.report_date = k.report_date AND f.n = k.n
JOIN known s ON s.report_date = k.report_date AND s.n = 28
WHERE k.n < 28 AND k.report_date + k.n <= last.day
