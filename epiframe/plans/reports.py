"""The five reporting views behind the dashboard, and their variants.

Each view reduces facts to one row per country (or date) before joining the
dimension. Latest coverage is shared with the analyses; a country without
coverage shows 0 unless ``missing_coverage=None`` leaves it unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_up, round_ratio, scaled_ratio
from ..operators import join_dimension, left_join_default, max_then_sum, national_rows
from .analytics import healthcare_outcomes

SNAPSHOT_COLUMNS = ["country", "continent", "region", "income_group", "population_2020", "median_age",
                    "gdp_per_capita_usd", "healthcare_index", "total_confirmed", "total_deaths",
                    "total_recovered", "active_cases", "cfr_pct", "recovery_rate_pct", "cases_per_million",
                    "deaths_per_million", "fully_vaccinated_pct"]
_DIM_COLUMNS = ["country", "region", "income_group", "population_2020", "median_age", "gdp_per_capita_usd",
                "healthcare_index"]


def _desc(c):
    return F.col(c).desc_nulls_last()


def _asc(c):
    return F.col(c).asc_nulls_last()


def _with_coverage(df: DataFrame, coverage: DataFrame, missing_coverage, distinct: bool = False) -> DataFrame:
    cov = coverage.select("country", F.col("fully_vax_pct").alias("fully_vaccinated_pct"))
    if distinct:
        cov = cov.distinct()
    if missing_coverage is None:
        return df.join(cov, "country", "left")
    return left_join_default(df, cov, "country", {"fully_vaccinated_pct": missing_coverage})


def country_snapshot(cases: DataFrame, coverage: DataFrame, countries: DataFrame,
                     missing_coverage=0) -> DataFrame:
    """Peak figures per country and feed continent, with attributes and coverage."""
    peaks = cases.groupBy("country", "continent").agg(
        F.max("confirmed").alias("total_confirmed"), F.max("deaths").alias("total_deaths"),
        F.max("recovered").alias("total_recovered"), F.max("active_estimated").alias("active_cases"),
        F.max("case_fatality_rate").alias("cfr"), F.max("recovery_rate").alias("rr"),
        F.max("cases_per_million").alias("cpm"), F.max("deaths_per_million").alias("dpm"))
    return _snapshot(peaks, coverage, countries, missing_coverage)


def _snapshot(peaks: DataFrame, coverage: DataFrame, countries: DataFrame, missing_coverage) -> DataFrame:
    shown = peaks.select(
        "country", "continent", "total_confirmed", "total_deaths", "total_recovered", "active_cases",
        round_half_up("cfr", 3).alias("cfr_pct"), round_half_up("rr", 1).alias("recovery_rate_pct"),
        round_half_up("cpm", 0).alias("cases_per_million"), round_half_up("dpm", 0).alias("deaths_per_million"))
    joined = join_dimension(shown, countries.select(*_DIM_COLUMNS))
    return (_with_coverage(joined, coverage, missing_coverage)
            .select(*SNAPSHOT_COLUMNS).orderBy(_desc("total_confirmed"), _asc("country")))


def country_snapshot_latest(state: DataFrame, coverage: DataFrame, countries: DataFrame,
                            missing_coverage=0) -> DataFrame:
    """The snapshot from current rows instead of peaks."""
    current = state.select(
        "country", "continent", F.col("confirmed").alias("total_confirmed"),
        F.col("deaths").alias("total_deaths"), F.col("recovered").alias("total_recovered"),
        F.col("active_estimated").alias("active_cases"), F.col("case_fatality_rate").alias("cfr"),
        F.col("recovery_rate").alias("rr"), F.col("cases_per_million").alias("cpm"),
        F.col("deaths_per_million").alias("dpm"))
    return _snapshot(current, coverage, countries, missing_coverage)


def global_timeseries(cases: DataFrame) -> DataFrame:
    """Per date: summed flows and the sum of each country's largest stock."""
    per_date = max_then_sum(cases, ["report_date", "country"], ["report_date"],
                            ["confirmed", "deaths"], flows=["new_cases", "new_deaths"])
    return per_date.select("report_date", F.col("new_cases").alias("daily_new_cases"),
                           F.col("new_deaths").alias("daily_new_deaths"),
                           F.col("confirmed").alias("total_confirmed"),
                           F.col("deaths").alias("total_deaths")).orderBy("report_date")


COUNTRY_TIMESERIES_COLUMNS = ["report_date", "country", "continent", "confirmed", "deaths", "new_cases",
                              "new_deaths", "case_fatality_rate", "cases_per_million", "deaths_per_million",
                              "active_estimated"]


def country_timeseries(cases: DataFrame) -> DataFrame:
    """National counts, rates and active cases per country and date."""
    return national_rows(cases).select(*COUNTRY_TIMESERIES_COLUMNS).orderBy(
        _asc("country"), "report_date", _asc("continent"))


def vaccination_progress(vax: DataFrame, countries: DataFrame) -> DataFrame:
    """Every vaccination row with dimension attributes and three coverage rates."""
    dim = countries.select("country", "continent", "region", "income_group", "population_2020")
    return (join_dimension(vax, dim).select(
        "vax_date", "country", "continent", "region", "income_group", "population_2020", "total_vaccinations",
        "people_vaccinated", "people_fully_vaccinated", "boosters", "daily_vaccinations",
        scaled_ratio("people_vaccinated", "population_2020", 100, 2).alias("pct_at_least_one_dose"),
        scaled_ratio("people_fully_vaccinated", "population_2020", 100, 2).alias("pct_fully_vaccinated"),
        scaled_ratio("boosters", "population_2020", 100, 2).alias("pct_boosted"),
        "vaccines_used").orderBy(_asc("country"), "vax_date"))


SCATTER_COLUMNS = ["country", "continent", "income_group", "healthcare_index", "gdp_per_capita_usd", "median_age",
                   "population_density", "deaths_per_million", "cases_per_million", "cfr", "fully_vaccinated_pct"]


def healthcare_scatter(outcomes: DataFrame, coverage: DataFrame, countries: DataFrame,
                       missing_coverage=0) -> DataFrame:
    """Healthcare outcomes with age, density and distinct latest coverage."""
    extra = countries.select("country", "median_age", "population_density")
    joined = outcomes.join(extra, "country", "inner")
    return (_with_coverage(joined, coverage, missing_coverage, distinct=True)
            .select(*SCATTER_COLUMNS).orderBy(_desc("deaths_per_million"), _asc("country")))


def healthcare_scatter_from_cases(cases: DataFrame, coverage: DataFrame, countries: DataFrame,
                                  missing_coverage=0) -> DataFrame:
    """The scatter computed from clean case rows (peak basis)."""
    return healthcare_scatter(healthcare_outcomes(cases, countries), coverage, countries, missing_coverage)


def kpi_summary(snapshot: DataFrame) -> DataFrame:
    """Four headline figures over the snapshot rows.

    Coverage is weighted by population over rows where both are known; the
    fatality rate is a ratio of sums.
    """
    known = F.col("fully_vaccinated_pct").isNotNull() & F.col("population_2020").isNotNull()
    weighted = F.when(known, (F.col("fully_vaccinated_pct") * 10 * F.col("population_2020")).cast("decimal(38,0)"))
    out = snapshot.agg(
        F.sum("total_confirmed").alias("total_cases"), F.sum("total_deaths").alias("total_deaths"),
        F.sum(weighted).alias("_w"), F.sum(F.when(known, F.col("population_2020"))).alias("_p"))
    return out.select(
        "total_cases", "total_deaths",
        round_ratio("_w", F.col("_p") * 10, 1).alias("vaccination_pct"),
        round_ratio("total_deaths", "total_cases", 3, 100).alias("cfr_pct"))
