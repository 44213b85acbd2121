-- Headline totals over one current row per country.
WITH s AS (
    SELECT COUNT(*)::BIGINT AS countries_affected, SUM(confirmed)::BIGINT AS global_confirmed,
           SUM(deaths)::BIGINT AS global_deaths, SUM(recovered)::BIGINT AS global_recovered
    FROM latest_country_state
)
SELECT countries_affected, global_confirmed, global_deaths, global_recovered,
       CASE WHEN global_confirmed = 0 THEN NULL
            ELSE (CAST(sign(global_deaths) * sign(global_confirmed)
                  * ((2 * abs(CAST(global_deaths AS HUGEINT)) * 100000 + abs(global_confirmed)) // (2 * abs(CAST(global_confirmed AS HUGEINT))))
                  AS DECIMAL(38,0)) / 1000)::DECIMAL(28,3) END AS global_cfr_pct
FROM s
