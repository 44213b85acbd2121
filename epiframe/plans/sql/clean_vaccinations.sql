-- Clean vaccination table: every raw row with a valid ISO date, typed counts, trimmed country.
SELECT
    CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS vax_date,
    trim(country, ' ') AS country,
    CASE WHEN trim(total_vaccinations, ' ') IS NULL OR trim(total_vaccinations, ' ') = '' THEN 0
         WHEN regexp_full_match(trim(total_vaccinations, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_vaccinations, ' ') AS BIGINT) END AS total_vaccinations,
    CASE WHEN trim(people_vaccinated, ' ') IS NULL OR trim(people_vaccinated, ' ') = '' THEN 0
         WHEN regexp_full_match(trim(people_vaccinated, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(people_vaccinated, ' ') AS BIGINT) END AS people_vaccinated,
    CASE WHEN trim(people_fully_vaccinated, ' ') IS NULL OR trim(people_fully_vaccinated, ' ') = '' THEN 0
         WHEN regexp_full_match(trim(people_fully_vaccinated, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(people_fully_vaccinated, ' ') AS BIGINT) END AS people_fully_vaccinated,
    CASE WHEN trim(boosters, ' ') IS NULL OR trim(boosters, ' ') = '' THEN 0
         WHEN regexp_full_match(trim(boosters, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(boosters, ' ') AS BIGINT) END AS boosters,
    CASE WHEN trim(daily_vaccinations, ' ') IS NULL OR trim(daily_vaccinations, ' ') = '' THEN 0
         WHEN regexp_full_match(trim(daily_vaccinations, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(daily_vaccinations, ' ') AS BIGINT) END AS daily_vaccinations,
    vaccines_used
FROM vaccination_reports
WHERE regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL
