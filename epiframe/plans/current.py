"""Current figures: one row per country from its latest report date.

Peaks (the default basis of the reports) mix dates and provinces; these jobs
use each country's latest date instead, preferring its national rows and
otherwise summing its provinces, with the rates recomputed from the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_up, round_ratio
from ..operators import NATIONAL, join_dimension
from .cleaning import derive_case_metrics, typed_key

_SUMS = ["confirmed", "deaths", "recovered", "new_cases", "new_deaths"]
STATE_COLUMNS = ["country", "report_date", "continent", "confirmed", "deaths", "recovered", "new_cases",
                 "new_deaths", "population", "case_fatality_rate", "recovery_rate", "cases_per_million",
                 "deaths_per_million", "active_estimated"]


def _level(rows):
    """Aggregates of one level (national rows or all rows) of a country-day."""
    def pick(c):
        return F.when(rows, F.col(c))
    return F.struct(*[F.sum(pick(c)).alias(c) for c in _SUMS],
                    F.max(pick("population")).alias("population"),
                    F.min(pick("continent")).alias("continent"),
                    F.count(F.when(rows, 1)).alias("n"))


def country_days(cases: DataFrame) -> DataFrame:
    """One row per (country, report_date): national figures, else summed provinces.

    A partial aggregate keyed by country and date, so a country with a very
    large share of rows is combined map-side.
    """
    nat = F.col("province_state") == NATIONAL
    per_day = (cases.filter(F.col("country").isNotNull())
               .groupBy("country", "report_date")
               .agg(_level(nat).alias("nat"), _level(F.lit(True)).alias("all")))
    chosen = F.when(F.col("nat.n") > 0, F.col("nat")).otherwise(F.col("all"))
    return per_day.select("country", "report_date", chosen.alias("s")).select(
        "country", "report_date", "s.continent", *[f"s.{c}" for c in _SUMS], "s.population")


def one_level(cases: DataFrame) -> DataFrame:
    """Each country's national rows if it has any on any date, else all its rows.

    A national figure covers everything since the last one, so mixing both levels
    would count cases twice. Rows without a country are left out.
    """
    national = F.col("province_state").isin(NATIONAL, "")
    named = cases.filter(F.col("country").isNotNull())
    levels = named.groupBy("country").agg(F.max(national).alias("_has_national"))
    return named.join(levels, "country").filter(~F.coalesce("_has_national", F.lit(False)) | national).drop("_has_national")


def latest_report_dates(cases_raw: DataFrame) -> DataFrame:
    """The last valid report date of every country in the raw feed."""
    key = typed_key()
    return (cases_raw.select(key["country"].alias("country"), key["report_date"].alias("report_date"))
            .filter("country is not null and report_date is not null")
            .groupBy("country").agg(F.max("report_date").alias("report_date")))


def rows_of_dates(cases_raw: DataFrame, dates: DataFrame) -> DataFrame:
    """The raw rows of these countries and report dates, in all spellings.

    Cleaning only merges rows of one country and date, so it gives these rows the
    same result whether or not the others are there.
    """
    key = typed_key()
    wanted = dates.select(F.col("country").alias("_country"), F.col("report_date").alias("_date"))
    return cases_raw.join(wanted, (key["country"] == F.col("_country")) & (key["report_date"] == F.col("_date")), "left_semi")


def latest_country_state(cases: DataFrame) -> DataFrame:
    """One current row per country with recomputed rates."""
    days = country_days(cases)
    latest = days.groupBy("country").agg(
        F.max_by(F.struct(*[c for c in days.columns if c != "country"]), "report_date").alias("s"))
    flat = latest.select("country", "s.*")
    return derive_case_metrics(flat).select(*STATE_COLUMNS)


def global_totals_latest(state: DataFrame) -> DataFrame:
    """Headline totals over the current rows, one per country."""
    return state.agg(
        F.count(F.lit(1)).alias("countries_affected"),
        F.sum("confirmed").alias("global_confirmed"),
        F.sum("deaths").alias("global_deaths"),
        F.sum("recovered").alias("global_recovered"),
    ).withColumn("global_cfr_pct", round_ratio("global_deaths", "global_confirmed", 3, 100))


def _desc(c):
    return F.col(c).desc_nulls_last()


def _asc(c):
    return F.col(c).asc_nulls_last()


def top_countries_latest(state: DataFrame, k: int = 10) -> DataFrame:
    """Ten countries with the most current confirmed cases."""
    from pyspark.sql import Window
    top = state.orderBy(_desc("confirmed"), _asc("country")).limit(k)
    w = Window.orderBy(_desc("confirmed"))
    return (top.withColumn("rank", F.rank().over(w).cast("long")).orderBy("rank", _asc("country"))
            .select("rank", "country", "continent", F.col("confirmed").alias("total_confirmed"),
                    F.col("deaths").alias("total_deaths"),
                    round_half_up("case_fatality_rate", 2).alias("cfr_pct"),
                    round_half_up("cases_per_million", 0).alias("cases_per_million")))


def highest_fatality_latest(state: DataFrame, min_confirmed: int = 100_000, k: int = 15) -> DataFrame:
    """Highest current fatality rates among countries above a case threshold."""
    return (state.filter(F.col("confirmed") >= min_confirmed)
            .orderBy(_desc("case_fatality_rate"), _asc("country")).limit(k)
            .select("country", "continent", "confirmed", "deaths",
                    round_half_up("case_fatality_rate", 3).alias("cfr_pct")))


def per_capita_ranking_latest(state: DataFrame, k: int = 15) -> DataFrame:
    """Highest current cases per million."""
    return (state.orderBy(_desc("cases_per_million"), _asc("country")).limit(k)
            .select("country", "continent", round_half_up("cases_per_million", 0).alias("cases_per_million"),
                    round_half_up("deaths_per_million", 0).alias("deaths_per_million")))


def coverage_vs_fatality_latest(state: DataFrame, coverage: DataFrame) -> DataFrame:
    """Current confirmed and fatality rate beside latest full coverage."""
    return (state.join(coverage.select("country", "fully_vax_pct"), "country", "inner")
            .select("country", "confirmed", round_half_up("case_fatality_rate", 3).alias("cfr_pct"),
                    "fully_vax_pct")
            .orderBy(_desc("confirmed"), _asc("country")))


def _mean(c, digits, value_digits):
    from ..functions import exact_mean
    return exact_mean(c, digits, value_digits)


def continent_summary_latest(state: DataFrame) -> DataFrame:
    """Per continent sums and per-country means of the current rows."""
    return (state.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_deaths"),
        _mean("case_fatality_rate", 3, 4).alias("avg_cfr"),
        _mean("cases_per_million", 0, 2).alias("avg_cases_per_million"))
        .orderBy(_desc("total_confirmed"), _asc("continent")))


def income_group_summary_latest(state: DataFrame, countries: DataFrame) -> DataFrame:
    """Per income group sums and per-country means of the current rows."""
    joined = join_dimension(state, countries.select("country", "income_group", "healthcare_index"))
    return (joined.groupBy("income_group").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("confirmed").alias("total_confirmed"),
        _mean("case_fatality_rate", 3, 4).alias("avg_cfr"),
        F.round(F.avg("healthcare_index"), 1).alias("avg_healthcare_index"))
        .orderBy(_desc("total_confirmed"), _asc("income_group")))


def healthcare_outcomes_latest(state: DataFrame, countries: DataFrame) -> DataFrame:
    """Current mortality and case rates per country beside its attributes."""
    rates = state.select("country", "deaths_per_million", "cases_per_million",
                         F.col("case_fatality_rate").alias("cfr"))
    dim = countries.select("country", "continent", "income_group", "healthcare_index", "gdp_per_capita_usd")
    return (join_dimension(rates, dim)
            .select("country", "continent", "income_group", "healthcare_index", "gdp_per_capita_usd",
                    "deaths_per_million", "cases_per_million", "cfr")
            .orderBy(_desc("deaths_per_million"), _asc("country")))
