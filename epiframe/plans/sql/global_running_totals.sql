-- Daily global flows with running totals.
WITH d AS (
    SELECT report_date, SUM(new_cases)::BIGINT AS daily_new_cases, SUM(new_deaths)::BIGINT AS daily_new_deaths
    FROM clean_cases GROUP BY report_date
)
SELECT report_date, daily_new_cases, daily_new_deaths,
       SUM(daily_new_cases) OVER (ORDER BY report_date)::BIGINT AS cumulative_cases,
       SUM(daily_new_deaths) OVER (ORDER BY report_date)::BIGINT AS cumulative_deaths
FROM d ORDER BY report_date
