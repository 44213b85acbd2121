"""Fixed schemas of the inputs and of the clean tables."""

from pyspark.sql import types as T

COUNT_COLUMNS = ["confirmed", "deaths", "recovered", "new_cases", "new_deaths", "population"]
VAX_COUNT_COLUMNS = ["total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
                     "boosters", "daily_vaccinations"]

_S = T.StringType()

# The raw case feed: every delivered value is text; ingested_at is the arrival instant.
CASE_REPORTS = T.StructType([
    T.StructField("date", _S), T.StructField("country", _S), T.StructField("province_state", _S),
    T.StructField("confirmed", _S), T.StructField("deaths", _S), T.StructField("recovered", _S),
    T.StructField("active", _S), T.StructField("new_cases", _S), T.StructField("new_deaths", _S),
    T.StructField("population", _S), T.StructField("continent", _S),
    T.StructField("ingested_at", T.TimestampType()),
])
CASE_RAW_COLUMNS = [f.name for f in CASE_REPORTS.fields]

# The raw vaccination feed.
VACCINATION_REPORTS = T.StructType([
    T.StructField("date", _S), T.StructField("country", _S),
    T.StructField("total_vaccinations", _S), T.StructField("people_vaccinated", _S),
    T.StructField("people_fully_vaccinated", _S), T.StructField("boosters", _S),
    T.StructField("daily_vaccinations", _S), T.StructField("vaccines_used", _S),
    T.StructField("ingested_at", T.TimestampType()),
])
VAX_RAW_COLUMNS = [f.name for f in VACCINATION_REPORTS.fields]

# The typed country dimension; country is its key.
COUNTRY_REF = T.StructType([
    T.StructField("country", _S, False), T.StructField("continent", _S),
    T.StructField("region", _S), T.StructField("income_group", _S),
    T.StructField("population_2020", T.LongType()),
    T.StructField("population_density", T.DoubleType()),
    T.StructField("median_age", T.DoubleType()),
    T.StructField("gdp_per_capita_usd", T.DoubleType()),
    T.StructField("healthcare_index", T.DoubleType()),
])

RATE4 = T.DecimalType(28, 4)
RATE2 = T.DecimalType(28, 2)

CLEAN_CASES = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("country", _S),
    T.StructField("continent", _S), T.StructField("province_state", _S),
    T.StructField("confirmed", T.LongType()), T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()), T.StructField("new_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()), T.StructField("population", T.LongType()),
    T.StructField("case_fatality_rate", RATE4), T.StructField("recovery_rate", RATE4),
    T.StructField("cases_per_million", RATE2), T.StructField("deaths_per_million", RATE2),
    T.StructField("active_estimated", T.LongType()),
])
CLEAN_CASE_COLUMNS = [f.name for f in CLEAN_CASES.fields]
CLEAN_CASE_KEY = ["report_date", "country", "continent", "province_state"]

CLEAN_VACCINATIONS = T.StructType([
    T.StructField("vax_date", T.DateType()), T.StructField("country", _S),
    T.StructField("total_vaccinations", T.LongType()), T.StructField("people_vaccinated", T.LongType()),
    T.StructField("people_fully_vaccinated", T.LongType()), T.StructField("boosters", T.LongType()),
    T.StructField("daily_vaccinations", T.LongType()), T.StructField("vaccines_used", _S),
])
CLEAN_VAX_COLUMNS = [f.name for f in CLEAN_VACCINATIONS.fields]
