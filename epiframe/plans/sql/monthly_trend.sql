-- Monthly flows over national rows and allow-listed provinces.
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
       SUM(new_cases)::BIGINT AS monthly_new_cases, SUM(new_deaths)::BIGINT AS monthly_new_deaths
FROM clean_cases
WHERE province_state IN ('All', 'Hubei', 'New York', 'Washington', 'California', 'New Jersey', 'Texas',
                         'Florida', 'Illinois', 'Guangdong', 'Beijing', 'Shanghai')
GROUP BY 1 ORDER BY 1
