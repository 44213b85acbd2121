-- Rows whose column is NULL or exactly '' (no trimming).
SELECT COUNT(*)::BIGINT AS total_rows,
       COUNT(*) FILTER (WHERE "date" IS NULL OR "date" = '')::BIGINT AS null_date,
       COUNT(*) FILTER (WHERE country IS NULL OR country = '')::BIGINT AS null_country,
       COUNT(*) FILTER (WHERE confirmed IS NULL OR confirmed = '')::BIGINT AS null_confirmed,
       COUNT(*) FILTER (WHERE deaths IS NULL OR deaths = '')::BIGINT AS null_deaths,
       COUNT(*) FILTER (WHERE continent IS NULL OR continent = '')::BIGINT AS null_continent
FROM case_reports
