-- Histogram of raw date length and fifth character.
SELECT length("date")::BIGINT AS date_len, substring("date", 5, 1) AS separator, COUNT(*)::BIGINT AS cnt
FROM case_reports GROUP BY 1, 2
