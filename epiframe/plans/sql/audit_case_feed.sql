-- One row per raw-feed check with its failing row count.
WITH v AS (
    SELECT *,
        TRY_CAST(CASE WHEN regexp_full_match(trim(confirmed, ' '), '[+-]?[0-9]+') THEN trim(confirmed, ' ') END AS BIGINT) AS c,
        TRY_CAST(CASE WHEN regexp_full_match(trim(deaths, ' '), '[+-]?[0-9]+') THEN trim(deaths, ' ') END AS BIGINT) AS d
    FROM case_reports
), t AS (SELECT COUNT(*)::BIGINT AS n FROM case_reports)
SELECT 'blank_date' AS "check", COUNT(*) FILTER (WHERE "date" IS NULL OR "date" = '')::BIGINT AS failing_rows, (SELECT n FROM t) AS total_rows FROM v
UNION ALL SELECT 'blank_country', COUNT(*) FILTER (WHERE country IS NULL OR country = '')::BIGINT, (SELECT n FROM t) FROM v
UNION ALL SELECT 'blank_confirmed', COUNT(*) FILTER (WHERE confirmed IS NULL OR confirmed = '')::BIGINT, (SELECT n FROM t) FROM v
UNION ALL SELECT 'blank_deaths', COUNT(*) FILTER (WHERE deaths IS NULL OR deaths = '')::BIGINT, (SELECT n FROM t) FROM v
UNION ALL SELECT 'blank_continent', COUNT(*) FILTER (WHERE continent IS NULL OR continent = '')::BIGINT, (SELECT n FROM t) FROM v
UNION ALL SELECT 'non_numeric', COUNT(*) FILTER (WHERE (confirmed IS NOT NULL AND NOT regexp_matches(confirmed, '^[0-9]'))
                                               OR (deaths IS NOT NULL AND NOT regexp_matches(deaths, '^[0-9]')))::BIGINT, (SELECT n FROM t) FROM v
UNION ALL SELECT 'impossible', COUNT(*) FILTER (WHERE c < 0 OR d < 0 OR d > c)::BIGINT, (SELECT n FROM t) FROM v
