-- Kept raw case rows (one per raw key) that cleaning cannot use, with the reason.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY "date", country, province_state
            ORDER BY confirmed DESC NULLS LAST, deaths ASC NULLS LAST, recovered ASC NULLS LAST,
                     active ASC NULLS LAST, new_cases ASC NULLS LAST, new_deaths ASC NULLS LAST,
                     population ASC NULLS LAST, continent ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
        FROM case_reports) AS r
    WHERE rn = 1
), flagged AS (
    SELECT *,
        coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false) AS good_date,
        (trim(confirmed, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(confirmed, ' '), '[+-]?[0-9]+') THEN trim(confirmed, ' ') END AS BIGINT) IS NULL)
        OR (trim(deaths, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(deaths, ' '), '[+-]?[0-9]+') THEN trim(deaths, ' ') END AS BIGINT) IS NULL)
        OR (trim(recovered, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(recovered, ' '), '[+-]?[0-9]+') THEN trim(recovered, ' ') END AS BIGINT) IS NULL)
        OR (trim(new_cases, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(new_cases, ' '), '[+-]?[0-9]+') THEN trim(new_cases, ' ') END AS BIGINT) IS NULL)
        OR (trim(new_deaths, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') THEN trim(new_deaths, ' ') END AS BIGINT) IS NULL)
        OR (trim(population, ' ') <> '' AND TRY_CAST(CASE WHEN regexp_full_match(trim(population, ' '), '[+-]?[0-9]+') THEN trim(population, ' ') END AS BIGINT) IS NULL)
        AS junk
    FROM kept
)
SELECT "date", country, province_state, confirmed, deaths, recovered, active, new_cases, new_deaths, population,
       continent, ingested_at,
       CASE WHEN NOT good_date THEN 'bad_date' ELSE 'bad_count' END AS reason
FROM flagged
WHERE NOT good_date OR coalesce(junk, false)
