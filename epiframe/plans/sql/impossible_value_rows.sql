-- Raw rows with negative counts or more deaths than confirmed, integers only.
WITH v AS (
    SELECT *,
        TRY_CAST(CASE WHEN regexp_full_match(trim(confirmed, ' '), '[+-]?[0-9]+') THEN trim(confirmed, ' ') END AS BIGINT) AS c,
        TRY_CAST(CASE WHEN regexp_full_match(trim(deaths, ' '), '[+-]?[0-9]+') THEN trim(deaths, ' ') END AS BIGINT) AS d
    FROM case_reports)
SELECT "date", country, confirmed, deaths, new_cases, new_deaths FROM v
WHERE c < 0 OR d < 0 OR d > c
