-- First and last clean report date.
SELECT MIN(report_date) AS earliest, MAX(report_date) AS latest FROM clean_cases
