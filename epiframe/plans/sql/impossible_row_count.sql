-- Clean rows with deaths above confirmed.
SELECT COUNT(*) FILTER (WHERE deaths > confirmed)::BIGINT AS impossible_rows FROM clean_cases
