-- Distinct clean countries.
SELECT COUNT(DISTINCT country)::BIGINT AS n_countries FROM clean_cases
