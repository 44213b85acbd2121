"""Scalar expressions: parsing, exact rounding, text tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from epiframe.functions import (clamped_remainder, is_blank, looks_numeric, normalize_text, pack_texts, parse_integer,
                                percent_change, round_ratio, scaled_ratio, to_count, to_iso_date, unpack_texts, utc_day)


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(201, 20000), (1, 8), (-1, 8), (1, -8), (0, 5), (2, 3), (None, 3), (5, 0), (49996, 100000)]
    got = one(spark, round_ratio("n", "d", 2, 100), rows, "n long, d long")
    assert got == [Decimal("1.01"), Decimal("12.50"), Decimal("-12.50"), Decimal("-12.50"), Decimal("0.00"),
                   Decimal("66.67"), None, None, Decimal("50.00")]


def test_round_ratio_is_the_same_for_small_and_wide_numbers(spark):
    values = [0, 1, -1, 3, 8, 49_995, 10 ** 10, 10 ** 10 + 1, -10 ** 12, 2 ** 63 - 1, -2 ** 63]
    pairs = [(n, d) for n in values for d in values if abs(n * 10 ** 8) < 10 ** 28 * max(abs(d), 1)]
    for col in (round_ratio("n", "d", 2, 10 ** 6), round_ratio(F.col("n").cast("decimal(38,0)"), "d", 2, 10 ** 6)):
        for (n, d), got in zip(pairs, one(spark, col, pairs, "n long, d long")):
            nearest = d and (2 * abs(n) * 10 ** 8 + abs(d)) // (2 * abs(d)) * (1 if (n < 0) == (d < 0) else -1)
            assert got == (Decimal(nearest).scaleb(-2) if d else None), (n, d)


def test_packed_texts_sort_and_come_back_as_they_were(spark):
    # Made up for the test, with the characters that packing itself uses.
    values = [None, "", "+", "-", "9", "10", "\x00", "\x00\x01", "\x01", "\x01\x00", "\x01\x01", "\x01\x02", "\x02", "é", "\U0010ffff"]
    df = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string").select("a", "b", pack_texts("a", "b").alias("p"))
    plain = [tuple(r) for r in df.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()).select("a", "b").collect()]
    assert [tuple(r) for r in df.orderBy("p").select(*unpack_texts("p", 2)).collect()] == plain
    assert one(spark, round_ratio("n", "d", 0, 100), [(1, 8), (-1, 8), (3, 8)], "n long, d long") == \
        [Decimal("13"), Decimal("-13"), Decimal("38")]


def test_round_ratio_large_values(spark):
    n, d = 9_000_000_000_000, 1_439_000_001
    got = one(spark, round_ratio("n", "d", 2, 1_000_000), [(n, d)], "n long, d long")[0]
    exact = (Decimal(n) * 1_000_000 / Decimal(d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert got == exact


def test_scaled_ratio_zero_denominator(spark):
    rows = [(5, 0), (None, 0), (5, None)]
    assert one(spark, scaled_ratio("n", "d", 100, 4, on_zero=0), rows, "n long, d long") == \
        [Decimal("0.0000"), Decimal("0.0000"), None]


def test_percent_change_sign_and_zero_base(spark):
    rows = [(100, 150), (100, 50), (0, 5), (3, 4)]
    assert one(spark, percent_change("a", "b", 1), rows, "a long, b long") == \
        [Decimal("50.0"), Decimal("-50.0"), None, Decimal("33.3")]


def test_to_count(spark):
    rows = [(None,), ("",), (" 7 ",), ("12abc",), ("-3",), ("+4",), ("12.0",), ("n/a",), ("99999999999999999999",)]
    assert one(spark, to_count("c"), rows, "c string") == [0, 0, 7, None, -3, 4, None, None, None]


def test_to_count_raise_on_junk(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([("12abc",)], "c string").select(to_count("c", on_error="raise")).collect()


def test_parse_integer_leaves_blank_unknown(spark):
    assert one(spark, parse_integer("c"), [("",), (None,), (" 5",)], "c string") == [None, None, 5]


def test_to_iso_date(spark):
    rows = [("1/22/20",), ("2020/01/22",), ("2020-02-30",), (None,), (" 2021-03-04 ",), ("2021-13-01",),
            ("20210304",), ("2021-03-04",), ("2020-02-29",)]
    got = one(spark, to_iso_date("d").cast("string"), rows, "d string")
    assert got == [None] * 7 + ["2021-03-04", "2020-02-29"]


def test_text_predicates(spark):
    rows = [("12abc",), ("-5",), ("",), (None,), (" 7",), ("007",)]
    assert one(spark, looks_numeric("c"), rows, "c string") == [True, False, False, None, False, True]
    assert one(spark, looks_numeric("c", strict=True), rows, "c string") == [False, False, False, None, False, True]
    assert one(spark, is_blank("c"), rows, "c string") == [False, False, True, True, False, False]


def test_province_normalisation(spark):
    rows = [(None,), ("",), (" ",), (" Hubei ",)]
    assert one(spark, normalize_text("p", "All"), rows, "p string") == ["All", "All", "", "Hubei"]


def test_clamped_remainder(spark):
    rows = [(10, 3, 2), (10, 8, 5), (None, 1, 1)]
    assert one(spark, clamped_remainder("a", "b", "c"), rows, "a long, b long, c long") == [5, 0, 0]


def test_utc_day_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2021-03-04 23:30:00' AS ts")
    assert df.select(utc_day("ts").cast("string")).first()[0] == "2021-03-04"
    assert df.select(F.lit(1)).count() == 1
