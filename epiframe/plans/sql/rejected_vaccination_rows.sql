-- Raw vaccination rows whose date is not a real yyyy-MM-dd date, unchanged.
SELECT "date", country, total_vaccinations, people_vaccinated, people_fully_vaccinated, boosters,
       daily_vaccinations, vaccines_used, ingested_at
FROM vaccination_reports
WHERE NOT coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false)
