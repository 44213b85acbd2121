"""Finds place names that are probably two spellings of one place.

Names within two edits of each other share a piece: cut into three parts, at least one part of the
shorter name stands unchanged in the other, moved by two characters at most. An index
of parts finds all such pairs by equality, and only those are measured.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import NATIONAL

MOST_EDITS = 2


@cache
def _accents() -> tuple[str, str]:
    """Characters with accents, followed by the accents themselves, and the same characters without."""
    plain, marks = {}, []
    for char in map(chr, range(0x80, 0x30000)):
        parts = unicodedata.normalize("NFD", char)
        base = "".join(c for c in parts if not unicodedata.combining(c))
        if not base:
            marks.append(char)
        elif parts != char and len(base) == 1:
            plain[char] = base
    return "".join([*plain, *marks]), "".join(plain.values())


def compared_form(name: str) -> Column:
    """A name in lower case, without accents, outer spaces or repeated white space."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), *_accents()), r"(?U)\s+", " "))


def _parts(form: Column) -> Column:
    """``(length, part, piece)``: the form's three parts. A piece ``''`` stands for a form too short for three, which only equals itself."""
    size = F.length(form)
    cut = F.array(*[F.struct(size.alias("length"), F.lit(i).alias("part"), F.substring(
        form, F.floor(size * i / 3).cast("int") + 1, (F.floor(size * (i + 1) / 3) - F.floor(size * i / 3)).cast("int")).alias("piece"))
        for i in range(MOST_EDITS + 1)])
    whole = F.array(F.struct(size.alias("length"), F.lit(-1).alias("part"), form.alias("piece")))
    return F.when(size > MOST_EDITS, cut).otherwise(whole)


def _places_of_parts(form: Column) -> Column:
    """Every ``(length, part, piece)`` under which a form as long or up to two characters shorter would be found."""
    size, found = F.length(form), []
    for less in range(MOST_EDITS + 1):
        length = size - less
        for i in range(MOST_EDITS + 1):
            start, end = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
            found += [F.when((length > MOST_EDITS) & (start + shift >= 0) & (end + shift <= size), F.struct(
                length.alias("length"), F.lit(i).alias("part"),
                F.substring(form, (start + shift).cast("int") + 1, (end - start).cast("int")).alias("piece")))
                for shift in range(-MOST_EDITS, MOST_EDITS + 1)]
    whole = F.when(size <= MOST_EDITS, F.struct(size.alias("length"), F.lit(-1).alias("part"), form.alias("piece")))
    return F.array_distinct(F.array_compact(F.array(*found, whole)))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of ``(level, country, name)`` in one level and country whose compared forms are at most two edits apart.

    The edits are fewer than half the shorter form's length. ``name_a`` is the smaller name in binary order.
    """
    # A name gets many rows below, which Spark doesn't foresee when it chooses what to broadcast.
    forms = names.hint("merge").select("level", "country", "name", compared_form("name").alias("form")).where("form <> ''")
    # One entry per form, so many spellings of it meet others once.
    spelt = forms.groupBy("level", "country", "form").agg(F.collect_set("name").alias("names"))
    group = [F.col("level"), F.coalesce("country", F.lit("")).alias("within")]
    shorter = spelt.select(*group, F.col("form").alias("a"), F.inline(_parts(F.col("form"))))
    longer = spelt.select(*group, F.col("form").alias("b"), F.inline(_places_of_parts(F.col("form"))))
    met = shorter.join(longer, ["level", "within", "length", "part", "piece"]).select("level", "within", "a", "b").distinct()
    edits = F.levenshtein("a", "b", MOST_EDITS)
    met = met.where((F.length("a") < F.length("b")) | (F.col("a") <= F.col("b"))).withColumn("edits", edits).where(
        (F.col("edits") >= 0) & (2 * F.col("edits") < F.least(F.length("a"), F.length("b"))))
    forms = forms.select(*group, "country", "name", "form")
    pairs = met.join(forms.select("level", "within", "country", F.col("name").alias("x"), F.col("form").alias("a")), ["level", "within", "a"]).join(
        forms.select("level", "within", F.col("name").alias("y"), F.col("form").alias("b")), ["level", "within", "b"])
    return pairs.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y"))).select(
        "level", "country", F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"), "edits")


def reported_dates(cases: DataFrame) -> DataFrame:
    """One row per ``(country, province_state)`` with its report dates, as few as the calendar has."""
    return cases.groupBy("country", "province_state").agg(F.collect_set("report_date").alias("dates"))


def _levels(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(level, country, name)`` and the other columns of ``places``, for countries and for provinces."""
    others = [c for c in places.columns if c not in ("country", "province_state")]
    none = F.lit(None).cast("string")
    provinces = places.where(F.col("province_state") != NATIONAL).where("country is not null")
    return (places.select(F.lit("country").alias("level"), none.alias("country"), F.col("country").alias("name"), *others),
            provinces.select(F.lit("province").alias("level"), "country", F.col("province_state").alias("name"), *others))


def place_names(places: DataFrame, vaccinations: DataFrame, countries: DataFrame) -> DataFrame:
    """The distinct ``(level, country, name)`` of all inputs; provinces have a country."""
    reported, provinces = _levels(places.select("country", "province_state"))
    others = vaccinations.select("country").unionByName(countries.select("country"))
    names = reported.unionByName(provinces).unionByName(
        others.select(F.lit("country").alias("level"), F.lit(None).cast("string").alias("country"), F.col("country").alias("name")))
    return names.where("name is not null and name <> ''").distinct()


def similar_place_names(names: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of countries, and of provinces within a country, that may be one place, with the number of dates on which both reported.

    ``names`` are those of ``place_names`` and ``places`` those of ``reported_dates``.
    Spellings of one place seldom report on the same date.
    """
    countries, provinces = _levels(places)
    # The dates of a country are those of all its provinces, each once.
    days = countries.select("level", "country", "name", F.explode("dates").alias("day")).distinct()
    dates = days.groupBy("level", "country", "name").agg(F.collect_set("day").alias("dates")).unionByName(provinces)
    pairs = close_names(names)
    for name, found in (("name_a", "dates_a"), ("name_b", "dates_b")):
        of_name = dates.select(F.col("level").alias("at_level"), F.col("country").alias("at_country"), F.col("name").alias("at_name"),
                               F.col("dates").alias(found))
        pairs = pairs.join(of_name, (F.col(name) == F.col("at_name")) & (F.col("level") == F.col("at_level"))
                           & F.col("country").eqNullSafe(F.col("at_country")), "left").drop("at_level", "at_country", "at_name")
    shared = F.array_size(F.array_intersect("dates_a", "dates_b")).cast("long")
    return pairs.select("level", "country", "name_a", "name_b", "edits", F.coalesce(shared, F.lit(0).cast("long")).alias("shared_dates"))
