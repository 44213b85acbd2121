"""Dashboard data work: filters, cross-filtering, targets and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import in_period, scaled_ratio
from ..operators import NATIONAL, as_of_join, correlation
from .current import one_level


def matching_countries(countries: DataFrame, continent=None, country=None, income_group=None) -> DataFrame | None:
    """Dimension rows matching every given attribute filter; None when none is given."""
    conds = [F.col(c) == v for c, v in
             (("continent", continent), ("country", country), ("income_group", income_group)) if v is not None]
    if not conds:
        return None
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return countries.filter(cond).select("country")


def apply_filters(df: DataFrame, countries: DataFrame, date_col: str, continent=None, country=None,
                  income_group=None, date_range: Sequence[str] | None = None) -> DataFrame:
    """Restrict facts by the dashboard filters, combined with AND.

    Attribute filters match the dimension's values and keep facts of the
    matching countries through a left-semi join; the date range is inclusive
    and is pushed to the scan.
    """
    out = df
    if date_range is not None:
        out = out.filter(in_period(date_col, date_range[0], date_range[1]))
    selected = matching_countries(countries, continent, country, income_group)
    if selected is not None:
        out = out.join(selected, "country", "left_semi").select(*df.columns)
    return out


def cross_filter(df: DataFrame, selection: DataFrame, key: str = "country") -> DataFrame:
    """Rows of ``df`` whose key is among the selected entities."""
    return df.join(selection.select(key).distinct(), key, "left_semi").select(*df.columns)


def coverage_benchmark(coverage: DataFrame, target: int = 70) -> DataFrame:
    """Latest full coverage against a target: gap and whether it is met."""
    pct = F.col("fully_vax_pct")
    return (coverage.select(
        "country", "fully_vax_pct",
        (pct - F.lit(target)).cast("decimal(28,1)").alias("gap_pct"),
        (pct >= F.lit(target)).alias("meets_target"))
        .orderBy(pct.desc_nulls_last(), F.col("country").asc_nulls_last()))


def outcome_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation across per-country rows of two outcome columns.

    Only countries where both are known count; one row ``n, correlation``,
    with correlation NULL when fewer than two pairs remain or a side is
    constant. The input is one row per country, so this is a single global
    aggregate with partial sums per task.
    """
    return correlation(df, x, y)


def coverage_fatality_correlation(coverage_vs_fatality: DataFrame) -> DataFrame:
    """Pearson correlation of latest full coverage and peak fatality rate."""
    return outcome_correlation(coverage_vs_fatality, "fully_vax_pct", "cfr_pct")


def healthcare_mortality_correlation(outcomes: DataFrame) -> DataFrame:
    """Pearson correlation of healthcare index and peak deaths per million."""
    return outcome_correlation(outcomes, "healthcare_index", "deaths_per_million")


FACTORS = ["healthcare_index", "gdp_per_capita_usd", "median_age", "population_density", "fully_vaccinated_pct"]
OUTCOMES = ["deaths_per_million", "cases_per_million", "cfr"]


def outcome_rank_correlations(scatter: DataFrame) -> DataFrame:
    """Spearman's rank correlation of every country trait with every outcome; equal values share their mean rank.

    Only countries where both are known count, and are ranked among themselves. Values are counted first,
    so each rank comes from a window over distinct values.
    """
    pairs = scatter.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.lit(o).alias("outcome"), F.col(f).cast("double").alias("x"), F.col(o).cast("double").alias("y"))
        for f in FACTORS for o in OUTCOMES]))).where("x is not null and y is not null and not isnan(x) and not isnan(y)")
    key = ["factor", "outcome"]

    def ranks(side: str) -> DataFrame:
        up_to = F.sum("same").over(Window.partitionBy(*key).orderBy(side))
        return pairs.groupBy(*key, side).agg(F.count("*").alias("same")).select(
            *key, side, (up_to - (F.col("same") - 1) / 2).alias(f"rank_{side}"))

    found = pairs.join(ranks("x"), [*key, "x"]).join(ranks("y"), [*key, "y"]).groupBy(*key).agg(
        F.count("*").alias("n"), F.when((F.min("x") < F.max("x")) & (F.min("y") < F.max("y")), F.try_divide(
            F.covar_pop("rank_x", "rank_y"), F.stddev_pop("rank_x") * F.stddev_pop("rank_y"))).alias("rank_correlation"))
    every = scatter.sparkSession.createDataFrame([(f, o) for f in FACTORS for o in OUTCOMES], "factor string, outcome string")
    return every.join(found, key, "left").select(*key, F.coalesce("n", F.lit(0).cast("long")).alias("n"), "rank_correlation")


_NEW = ("new_cases", "new_deaths")


def daily_levels(cases: DataFrame) -> DataFrame:
    """New cases and deaths per country and date, national rows apart from the sum of the provinces, whose name is NULL.

    ``fatality_by_vaccination_level`` gives the same for these few rows as for the clean cases.
    """
    level = F.when(F.col("province_state").isin(NATIONAL, ""), NATIONAL).alias("province_state")
    return cases.groupBy("country", level, "report_date").agg(*[F.sum(c).alias(c) for c in _NEW])


def monthly_places(cases: DataFrame) -> DataFrame:
    """New cases and deaths per place and month, dated its first day.

    ``drill_down_summary`` gives the same for these few rows as for the clean cases.
    """
    month = F.trunc("report_date", "month").alias("report_date")
    return cases.groupBy("country", "province_state", month).agg(*[F.sum(c).alias(c) for c in _NEW])


def fatality_by_vaccination_level(cases: DataFrame, vaccinations: DataFrame, countries: DataFrame) -> DataFrame:
    """New cases, deaths and their ratio per income group and share of people fully vaccinated by then, in steps of 10%.

    A country moves up a band as its highest count so far grows and never falls back;
    ``coverage_band`` is NULL before its first count. Rows are first reduced to one per country and date.
    """
    populated = countries.where("population_2020 > 0").select("country", "income_group", "population_2020")
    sums = [F.sum(c).alias(c) for c in _NEW]
    days = one_level(cases).groupBy("country", "report_date").agg(*sums)
    counted = vaccinations.where("people_fully_vaccinated is not null").groupBy("country", "vax_date").agg(
        F.max("people_fully_vaccinated").alias("highest"))
    reached = counted.withColumn("highest", F.max("highest").over(Window.partitionBy("country").orderBy("vax_date")))
    band = F.expr("cast(least(greatest(highest, 0), population_2020) * 10 div population_2020 * 10 as int)")
    # least() would skip an unknown count.
    known = F.when(F.col("highest").isNotNull(), band).alias("coverage_band")
    by_country = (as_of_join(days, reached, "country", "report_date", "vax_date").join(populated, "country")
                  .groupBy("country", "income_group", known).agg(*sums))
    return by_country.groupBy("income_group", "coverage_band").agg(F.count("*").alias("countries"), *sums).withColumn(
        "cfr_pct", scaled_ratio("new_deaths", "new_cases", 100, 3))


def drill_down_summary(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """New cases and deaths of every place from world to province, for all time and each year and month.

    Above province level a country counts once, by ``one_level``. Rows are first
    reduced to one per place and month, which the higher levels then add up.
    """
    places = countries.select("country", "continent", "region")
    month = F.trunc("report_date", "month").alias("month")
    sums = [F.sum(c).alias(c) for c in _NEW]
    plain = cases.select("country", "province_state", "report_date", "new_cases", "new_deaths")

    def monthly(rows: DataFrame, *keys: str) -> DataFrame:
        known = rows.groupBy("country", *keys, month).agg(*sums).join(places, "country", "left")
        return known.withColumns({c: F.coalesce(c, F.lit("Unknown")) for c in ("continent", "region")})

    none = F.lit(None).cast("string")
    levels = {"world": [], "continent": ["continent"], "region": ["continent", "region"],
              "country": ["continent", "region", "country"]}
    up = F.inline(F.array(*[F.struct(F.lit(level).alias("place_level"), *[
        (F.col(c) if c in kept else none).alias(f"at_{c}") for c in levels["country"]]) for level, kept in levels.items()]))
    national = monthly(one_level(plain)).select("month", "new_cases", "new_deaths", up).select(
        "place_level", *[F.col(f"at_{c}").alias(c) for c in levels["country"]], none.alias("province_state"),
        "month", "new_cases", "new_deaths")
    provinces = monthly(plain.filter("country is not null and province_state not in ('All', '')"), "province_state").select(
        F.lit("province").alias("place_level"), *national.columns[1:])
    periods = F.inline(F.array(*[
        F.struct(F.lit(level).alias("period_level"), start.alias("period_start"))
        for level, start in (("all", F.lit(None).cast("date")), ("year", F.trunc("month", "year")), ("month", F.col("month")))]))
    keys = ["place_level", "continent", "region", "country", "province_state", "period_level", "period_start"]
    return national.unionByName(provinces).select("*", periods).groupBy(*keys).agg(*sums)
