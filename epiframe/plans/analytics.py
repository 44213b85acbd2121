"""The sixteen analytical questions over the clean tables.

"Peak" figures are per-column maxima over all dates and provinces, computed
with partial aggregation before any join. Per-country results are joined to
the country dimension only after they are reduced to one row per country.
Every sort breaks ties on the row's keys, with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (days_between, exact_mean, in_period, month_start, percent_change, round_half_up,
                         round_ratio, scaled_ratio)
from ..operators import NATIONAL, as_of_join, join_dimension, latest_per_key, national_rows, running_total, top_ranks_per_group

DEFAULT_PROVINCES = ("All", "Hubei", "New York", "Washington", "California", "New Jersey", "Texas",
                     "Florida", "Illinois", "Guangdong", "Beijing", "Shanghai")
DEFAULT_PERIODS = (("q1_2022", "2022-01-01", "2022-03-31"), ("q2_2022", "2022-04-01", "2022-06-30"))


def _desc(c):
    return F.col(c).desc_nulls_last()


def _asc(c):
    return F.col(c).asc_nulls_last()


def global_totals(cases: DataFrame) -> DataFrame:
    """Headline totals from each country's latest date, national rows only.

    A country whose latest date has only province rows is left out. Two
    partial aggregates: per (country, date), then the latest date per country
    with ``max_by``, so no task ever holds one country's whole series.
    """
    nat = F.col("province_state") == NATIONAL
    per_day = (cases.filter(F.col("country").isNotNull())
               .groupBy("country", "report_date")
               .agg(F.sum(F.when(nat, F.col("confirmed"))).alias("confirmed"),
                    F.sum(F.when(nat, F.col("deaths"))).alias("deaths"),
                    F.sum(F.when(nat, F.col("recovered"))).alias("recovered"),
                    F.count(F.when(nat, 1)).alias("national_rows")))
    latest = per_day.groupBy("country").agg(
        F.max_by(F.struct("confirmed", "deaths", "recovered", "national_rows"), "report_date").alias("s"))
    kept = latest.filter(F.col("s.national_rows") > 0)
    return kept.agg(
        F.count(F.lit(1)).alias("countries_affected"),
        F.sum("s.confirmed").alias("global_confirmed"),
        F.sum("s.deaths").alias("global_deaths"),
        F.sum("s.recovered").alias("global_recovered"),
    ).withColumn("global_cfr_pct", round_ratio("global_deaths", "global_confirmed", 3, 100))


def monthly_trend(cases: DataFrame, provinces: Sequence[str] = DEFAULT_PROVINCES) -> DataFrame:
    """Monthly sums of new cases and deaths over allow-listed provinces."""
    return (cases.filter(F.col("province_state").isin(list(provinces)))
            .groupBy(month_start("report_date").alias("month"))
            .agg(F.sum("new_cases").alias("monthly_new_cases"), F.sum("new_deaths").alias("monthly_new_deaths"))
            .orderBy("month"))


def peak_months(cases: DataFrame, n: int = 3) -> DataFrame:
    """The n highest months per continent by summed new cases, ties kept."""
    monthly = (cases.groupBy("continent", month_start("report_date").alias("month"))
               .agg(F.sum("new_cases").alias("new_cases")))
    ranked = top_ranks_per_group(monthly, "continent", "new_cases", n, rank_col="_rank")
    return ranked.orderBy(_asc("continent"), "_rank", "month").select("continent", "month", "new_cases")


def _peaks(cases: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    return cases.groupBy(*keys).agg(*[F.max(src).alias(out) for out, src in cols.items()])


def top_countries(cases: DataFrame, k: int = 10) -> DataFrame:
    """Ten countries with the most confirmed cases, by peak values."""
    peaks = _peaks(cases, ["country", "continent"], {
        "total_confirmed": "confirmed", "total_deaths": "deaths",
        "cfr": "case_fatality_rate", "cpm": "cases_per_million"})
    top = peaks.orderBy(_desc("total_confirmed"), _asc("country"), _asc("continent")).limit(k)
    return _rank_top(top, k)


def _rank_top(top: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(_desc("total_confirmed"))
    return (top.withColumn("rank", F.rank().over(w).cast("long"))
            .orderBy("rank", _asc("country"), _asc("continent"))
            .select("rank", "country", "continent", "total_confirmed", "total_deaths",
                    round_half_up("cfr", 2).alias("cfr_pct"),
                    round_half_up("cpm", 0).alias("cases_per_million")))


def highest_fatality(cases: DataFrame, min_confirmed: int = 100_000, k: int = 15) -> DataFrame:
    """Highest peak fatality rates among countries above a case threshold."""
    peaks = _peaks(cases, ["country", "continent"], {
        "confirmed": "confirmed", "deaths": "deaths", "cfr": "case_fatality_rate"})
    return (peaks.filter(F.col("confirmed") >= min_confirmed)
            .orderBy(_desc("cfr"), _asc("country"), _asc("continent")).limit(k)
            .select("country", "continent", "confirmed", "deaths", round_half_up("cfr", 3).alias("cfr_pct")))


def per_capita_ranking(cases: DataFrame, k: int = 15) -> DataFrame:
    """Highest peak cases per million, with peak deaths per million."""
    peaks = _peaks(cases, ["country", "continent"], {
        "cpm": "cases_per_million", "dpm": "deaths_per_million"})
    return (peaks.orderBy(_desc("cpm"), _asc("country"), _asc("continent")).limit(k)
            .select("country", "continent", round_half_up("cpm", 0).alias("cases_per_million"),
                    round_half_up("dpm", 0).alias("deaths_per_million")))


def growth_momentum(cases: DataFrame, first=DEFAULT_PERIODS[0], second=DEFAULT_PERIODS[1],
                    k: int = 15) -> DataFrame:
    """Countries whose new cases grew most between two periods.

    A period is ``(label, start, end)``, both ends inclusive; labels name the
    output columns. Rows outside both periods are filtered before grouping,
    so the scan can skip them.
    """
    (l1, s1, e1), (l2, s2, e2) = first, second
    p1 = in_period("report_date", s1, e1)
    p2 = in_period("report_date", s2, e2)
    sums = (cases.filter(F.col("country").isNotNull() & (p1 | p2))
            .groupBy("country")
            .agg(F.coalesce(F.sum(F.when(p1, F.col("new_cases"))), F.lit(0).cast("long")).alias(l1),
                 F.coalesce(F.sum(F.when(p2, F.col("new_cases"))), F.lit(0).cast("long")).alias(l2)))
    return (sums.filter(F.col(l1) > 0)
            .withColumn("change", F.col(l2) - F.col(l1))
            .withColumn("pct_change", percent_change(l1, l2, 1))
            .orderBy(_desc("pct_change"), _asc("country")).limit(k))


def vaccination_coverage(vax: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's rows on its latest vaccination date, as population shares.

    Every row on the latest date is kept. Countries missing from the dimension
    are dropped.
    """
    latest = latest_per_key(vax.filter(F.col("country").isNotNull()), ["country"], "vax_date")
    dim = countries.select("country", "population_2020")
    return (join_dimension(latest, dim)
            .select("country", "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "boosters",
                    "population_2020",
                    scaled_ratio("people_fully_vaccinated", "population_2020", 100, 1).alias("fully_vax_pct"),
                    scaled_ratio("people_vaccinated", "population_2020", 100, 1).alias("at_least_one_dose_pct"))
            .orderBy(_desc("fully_vax_pct"), _asc("country")))


def coverage_vs_fatality(cases: DataFrame, coverage: DataFrame) -> DataFrame:
    """Peak confirmed and peak fatality rate beside latest full coverage."""
    peaks = _peaks(cases.filter(F.col("country").isNotNull()), ["country"],
                   {"confirmed": "confirmed", "cfr": "case_fatality_rate"})
    return (peaks.join(coverage.select("country", "fully_vax_pct"), "country", "inner")
            .select("country", "confirmed", round_half_up("cfr", 3).alias("cfr_pct"), "fully_vax_pct")
            .orderBy(_desc("confirmed"), _asc("country")))


def rollout_speed(vax: DataFrame, countries: DataFrame, threshold: int = 50) -> DataFrame:
    """Days from a country's first vaccination report to reaching a one-dose share.

    The share is rounded to 2 places before the comparison. One grouped
    aggregate per country; no window over a country's series.
    """
    joined = join_dimension(vax.select("country", "vax_date", "people_vaccinated"),
                            countries.select("country", "population_2020"))
    reached = scaled_ratio("people_vaccinated", "population_2020", 100, 2) >= threshold
    per_country = joined.groupBy("country").agg(
        F.min("vax_date").alias("first_vax_date"),
        F.min(F.when(reached, F.col("vax_date"))).alias(f"date_reached_{threshold}pct"))
    return (per_country.withColumn(f"days_to_{threshold}pct",
                                   days_between(f"date_reached_{threshold}pct", "first_vax_date"))
            .orderBy(_asc(f"days_to_{threshold}pct"), _asc("country")))


def continent_summary(cases: DataFrame) -> DataFrame:
    """Per continent: countries, largest single figures and row-mean rates."""
    return (cases.groupBy("continent").agg(
        F.count_distinct("country").alias("countries"),
        F.max("confirmed").alias("total_confirmed"),
        F.max("deaths").alias("total_deaths"),
        exact_mean("case_fatality_rate", 3, 4).alias("avg_cfr"),
        exact_mean("cases_per_million", 0, 2).alias("avg_cases_per_million"))
        .orderBy(_desc("total_confirmed"), _asc("continent")))


def income_group_summary(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Per income group: countries, sum of distinct confirmed, row-weighted means.

    Cases are first reduced per country (row counts, rate sums) and to
    distinct (country, confirmed) pairs, and only those are joined to the
    dimension, so the join never carries the full fact table.
    """
    dim = countries.select("country", "income_group", "healthcare_index")
    per_country = cases.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("case_fatality_rate") * 10_000).cast("decimal(38,0)")).alias("cfr_sum"),
        F.count("case_fatality_rate").alias("cfr_n"))
    groups = join_dimension(per_country, dim).groupBy("income_group").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("cfr_sum").alias("cfr_sum"), F.sum("cfr_n").alias("cfr_n"),
        F.sum(F.col("healthcare_index") * F.col("n_rows")).alias("hc_sum"),
        F.sum(F.when(F.col("healthcare_index").isNotNull(), F.col("n_rows"))).alias("hc_n"))
    confirmed_values = join_dimension(
        cases.filter(F.col("confirmed").isNotNull()).select("country", "confirmed").distinct(),
        dim.select("country", "income_group"))
    totals = (confirmed_values.select("income_group", "confirmed").distinct()
              .groupBy("income_group").agg(F.sum("confirmed").alias("total_confirmed")))
    return (groups.join(totals, groups.income_group.eqNullSafe(totals.income_group), "left")
            .select(groups.income_group, "countries", "total_confirmed",
                    F.when(F.col("cfr_n") > 0, round_ratio("cfr_sum", F.col("cfr_n") * 10_000, 3))
                    .alias("avg_cfr"),
                    F.round(F.col("hc_sum") / F.col("hc_n"), 1).alias("avg_healthcare_index"))
            .orderBy(_desc("total_confirmed"), _asc("income_group")))


def healthcare_outcomes(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Peak mortality and case rates per country beside its attributes."""
    peaks = _peaks(cases.filter(F.col("country").isNotNull()), ["country"], {
        "deaths_per_million": "deaths_per_million", "cases_per_million": "cases_per_million",
        "cfr": "case_fatality_rate"})
    return _with_attributes(peaks, countries)


def _with_attributes(rates: DataFrame, countries: DataFrame) -> DataFrame:
    dim = countries.select("country", "continent", "income_group", "healthcare_index", "gdp_per_capita_usd")
    return (join_dimension(rates, dim)
            .select("country", "continent", "income_group", "healthcare_index", "gdp_per_capita_usd",
                    "deaths_per_million", "cases_per_million", "cfr")
            .orderBy(_desc("deaths_per_million"), _asc("country")))


def global_running_totals(cases: DataFrame) -> DataFrame:
    """Daily global flows with running totals; one row per date present.

    The unpartitioned running window sees one row per date only.
    """
    daily = cases.groupBy("report_date").agg(F.sum("new_cases").alias("daily_new_cases"),
                                             F.sum("new_deaths").alias("daily_new_deaths"))
    return running_total(daily, "report_date", {"cumulative_cases": "daily_new_cases",
                                                 "cumulative_deaths": "daily_new_deaths"}).orderBy("report_date")


COUNTRY_SERIES_COLUMNS = ["report_date", "country", "continent", "confirmed", "deaths", "new_cases", "new_deaths",
                          "cases_per_million", "deaths_per_million", "case_fatality_rate", "recovery_rate"]


def country_series(cases: DataFrame) -> DataFrame:
    """National rows per country and date, values unchanged."""
    return national_rows(cases).select(*COUNTRY_SERIES_COLUMNS).orderBy(
        _asc("country"), "report_date", _asc("continent"))


def _vaccinations_with_share(vax: DataFrame, countries: DataFrame) -> DataFrame:
    return join_dimension(vax, countries.select("country", "population_2020")).select(
        F.col("vax_date").alias("report_date"), "country", "total_vaccinations", "people_fully_vaccinated",
        "daily_vaccinations",
        scaled_ratio("people_fully_vaccinated", "population_2020", 100, 2).alias("fully_vax_pct"))


def vaccination_case_timeline(cases: DataFrame, vax: DataFrame, countries: DataFrame) -> DataFrame:
    """Each vaccination row beside the same day's national case row, if any."""
    c = national_rows(cases).select("report_date", "country", "new_cases", "new_deaths", "case_fatality_rate")
    return _vaccinations_with_share(vax, countries).join(c, ["report_date", "country"], "left").orderBy(_asc("country"), "report_date")


def vaccination_case_as_of(cases: DataFrame, vax: DataFrame, countries: DataFrame) -> DataFrame:
    """Each vaccination row beside the national case rows of the latest date up to its own."""
    known = national_rows(cases).select("country", F.col("report_date").alias("case_date"), "new_cases", "new_deaths", "case_fatality_rate")
    return as_of_join(_vaccinations_with_share(vax, countries), known, "country", "report_date", "case_date")
