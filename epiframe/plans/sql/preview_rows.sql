-- First twenty clean rows by the clean key.
SELECT * FROM clean_cases
ORDER BY report_date ASC NULLS LAST, country ASC NULLS LAST, province_state ASC NULLS LAST, continent ASC NULLS LAST
LIMIT 20
