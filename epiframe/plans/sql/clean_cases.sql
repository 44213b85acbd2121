-- Clean case table: dedupe per raw key by confirmed text, type, regroup, derive rates.
WITH kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY "date", country, province_state
            ORDER BY confirmed DESC NULLS LAST, deaths ASC NULLS LAST, recovered ASC NULLS LAST,
                     active ASC NULLS LAST, new_cases ASC NULLS LAST, new_deaths ASC NULLS LAST,
                     population ASC NULLS LAST, continent ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
        FROM case_reports) AS r
    WHERE rn = 1
), typed AS (
    SELECT
        CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS report_date,
        trim(country, ' ') AS country,
        trim(continent, ' ') AS continent,
        CASE WHEN province_state IS NULL OR province_state = '' THEN 'All' ELSE trim(province_state, ' ') END
            AS province_state,
        CASE WHEN trim(confirmed, ' ') IS NULL OR trim(confirmed, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(confirmed, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(confirmed, ' ') AS BIGINT) END AS confirmed,
        CASE WHEN trim(deaths, ' ') IS NULL OR trim(deaths, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(deaths, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(deaths, ' ') AS BIGINT) END AS deaths,
        CASE WHEN trim(recovered, ' ') IS NULL OR trim(recovered, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(recovered, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(recovered, ' ') AS BIGINT) END AS recovered,
        CASE WHEN trim(new_cases, ' ') IS NULL OR trim(new_cases, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(new_cases, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(new_cases, ' ') AS BIGINT) END AS new_cases,
        CASE WHEN trim(new_deaths, ' ') IS NULL OR trim(new_deaths, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(new_deaths, ' ') AS BIGINT) END AS new_deaths,
        CASE WHEN trim(population, ' ') IS NULL OR trim(population, ' ') = '' THEN 0
             WHEN regexp_full_match(trim(population, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(population, ' ') AS BIGINT) END AS population
    FROM kept
    WHERE regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime("date", '%Y-%m-%d') IS NOT NULL
), grouped AS (
    SELECT report_date, country, continent, province_state,
           CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
           CAST(SUM(recovered) AS BIGINT) AS recovered, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
           CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, MAX(population) AS population
    FROM typed
    GROUP BY report_date, country, continent, province_state
)
SELECT report_date, country, continent, province_state, confirmed, deaths, recovered, new_cases, new_deaths,
       population,
       CASE WHEN confirmed = 0 THEN CAST(0 AS DECIMAL(28,4))
            ELSE CAST(sign(deaths) * sign(confirmed)
                      * ((2 * abs(CAST(deaths AS HUGEINT)) * 1000000 + abs(confirmed)) // (2 * abs(CAST(confirmed AS HUGEINT))))
                      AS DECIMAL(38,0)) / 10000 END::DECIMAL(28,4) AS case_fatality_rate,
       CASE WHEN confirmed = 0 THEN CAST(0 AS DECIMAL(28,4))
            ELSE CAST(sign(recovered) * sign(confirmed)
                      * ((2 * abs(CAST(recovered AS HUGEINT)) * 1000000 + abs(confirmed)) // (2 * abs(CAST(confirmed AS HUGEINT))))
                      AS DECIMAL(38,0)) / 10000 END::DECIMAL(28,4) AS recovery_rate,
       CASE WHEN population = 0 THEN CAST(0 AS DECIMAL(28,2))
            ELSE CAST(sign(confirmed) * sign(population)
                      * ((2 * abs(CAST(confirmed AS HUGEINT)) * 100000000 + abs(population)) // (2 * abs(CAST(population AS HUGEINT))))
                      AS DECIMAL(38,0)) / 100 END::DECIMAL(28,2) AS cases_per_million,
       CASE WHEN population = 0 THEN CAST(0 AS DECIMAL(28,2))
            ELSE CAST(sign(deaths) * sign(population)
                      * ((2 * abs(CAST(deaths AS HUGEINT)) * 100000000 + abs(population)) // (2 * abs(CAST(population AS HUGEINT))))
                      AS DECIMAL(38,0)) / 100 END::DECIMAL(28,2) AS deaths_per_million,
       CASE WHEN confirmed IS NULL OR deaths IS NULL OR recovered IS NULL THEN 0
            ELSE greatest(0, confirmed - deaths - recovered) END AS active_estimated
FROM grouped
