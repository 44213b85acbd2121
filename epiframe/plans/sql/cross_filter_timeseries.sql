-- Country lines of the ten countries with the most confirmed cases.
SELECT * FROM country_timeseries
WHERE country IN (SELECT country FROM top_countries)
ORDER BY country, report_date, continent
