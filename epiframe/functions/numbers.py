"""Exact count parsing and exactly rounded rates.

Rates are rounded half away from zero on the exact rational value. They are
computed with scale-0 decimals: the quotient is taken as
``(2|n|m + |d|) - ((2|n|m + |d|) mod 2|d|)`` divided by ``2|d|``, which is an
exact integer, so no intermediate rounding can move a value across a half.
Operands small enough take the same steps in 64-bit integers, which is much faster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SIGNED_INTEGER, _col

_WIDE = "decimal(38,0)"


def parse_integer(c, trim: bool = True) -> Column:
    """An optionally signed integer's value as bigint; anything else is NULL."""
    c = _col(c)
    t = F.trim(c) if trim else c
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("long"))


def integer_value(c) -> Column:
    """An optionally signed integer of up to 38 digits as a decimal, for comparisons; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast(_WIDE))


def to_count(c, trim: bool = True, on_error: str = "null") -> Column:
    """NULL or '' becomes 0, an integer its value, and junk NULL (or an error).

    With ``on_error='raise'`` junk fails the query through an ANSI cast.
    """
    c = _col(c)
    t = F.trim(c) if trim else c
    if on_error == "raise":
        return F.when(t.isNull() | (t == ""), F.lit(0).cast("long")).otherwise(t.cast("long"))
    return F.when(t.isNull() | (t == ""), F.lit(0).cast("long")).otherwise(parse_integer(t, trim=False))


def is_junk_count(c) -> Column:
    """True when the trimmed text is neither NULL, '' nor an integer, however long."""
    t = F.trim(_col(c))
    return F.coalesce((t != "") & ~t.rlike(SIGNED_INTEGER), F.lit(False))


def _scale_literal(digits: int) -> Column:
    return F.lit(Decimal(1).scaleb(-digits)).cast(f"decimal({digits + 1},{digits})")


def _small_quotient(num: Column, den: Column, multiplier: int) -> Column:
    """``num * multiplier / den`` rounded half away from zero, as bigint; NULL if a step could leave 64 bits."""
    n, d = num.try_cast("long"), den.try_cast("long")
    most = 10 ** 18 // multiplier
    quotient = F.call_function("div", F.abs(n) * F.lit(2 * multiplier).cast("long") + F.abs(d), F.abs(d) * 2)
    return F.when(n.between(-most, most) & d.between(-most, most) & (d != 0),
                  F.when((n < 0) != (d < 0), -quotient).otherwise(quotient))


def round_ratio(num, den, digits: int, scale: int = 1) -> Column:
    """``num * scale / den`` rounded half away from zero to ``digits`` places.

    Both operands must be integer valued (bigint or scale-0 decimal). NULL when
    either is NULL; the caller decides what a zero denominator means.
    Returns ``decimal(28, digits)``.
    """
    num, den = _col(num), _col(den)

    def wide_quotient(pair: Column) -> Column:
        n, d = pair["n"], pair["d"]
        bottom = F.abs(d) * F.lit(2).cast(_WIDE)
        top = F.abs(n) * F.lit(2 * scale * 10 ** digits).cast(_WIDE) + F.abs(d)
        quotient = ((top - top % bottom) / bottom).cast(_WIDE)
        return F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)

    # Few numbers are wide. As a function over an array, their steps stay out of the generated code, which
    # the JVM would otherwise find too long to compile.
    wide = F.transform(F.array(F.struct(num.cast(_WIDE).alias("n"), den.cast(_WIDE).alias("d"))), wide_quotient)[0]
    small = _small_quotient(num, den, scale * 10 ** digits).cast(_WIDE)
    value = F.coalesce(small, wide)
    value = value * _scale_literal(digits) if digits > 0 else value
    return F.when((den != 0) & num.isNotNull(), value.cast(f"decimal(28,{digits})"))


def scaled_ratio(num, den, scale: int, digits: int, on_zero=None) -> Column:
    """Rounded percentage or per-million rate.

    A zero denominator gives ``on_zero`` (NULL by default); otherwise a NULL
    operand gives NULL.
    """
    d = _col(den)
    rate = round_ratio(num, d, digits, scale)
    if on_zero is None:
        return rate
    zero = F.lit(on_zero).cast(f"decimal(28,{digits})")
    return F.when(d == 0, zero).otherwise(rate)


def exact_mean(c, digits: int, value_digits: int) -> Column:
    """Aggregate: mean of a decimal column, exactly rounded half away from zero.

    NULLs are skipped; NULL when every value is NULL.
    """
    c = _col(c)
    total = F.sum((c * F.lit(10 ** value_digits)).cast(_WIDE))
    n = F.count(c)
    return F.when(n > 0, round_ratio(total, n * F.lit(10 ** value_digits), digits, 1))


def percent_change(before, after, digits: int = 1) -> Column:
    """``(after - before) * 100 / before``, rounded; NULL for a zero base."""
    b = _col(before)
    a = _col(after)
    return round_ratio(a - b, b, digits, 100)


def clamped_remainder(total, *parts) -> Column:
    """``total - sum(parts)`` with a floor of 0; 0 when any operand is NULL."""
    t = _col(total)
    cols = [_col(p) for p in parts]
    remainder = t
    for p in cols:
        remainder = remainder - p
    any_null = t.isNull()
    for p in cols:
        any_null = any_null | p.isNull()
    return F.when(any_null, F.lit(0).cast("long")).otherwise(F.greatest(F.lit(0).cast("long"), remainder))


def round_half_up(c, digits: int) -> Column:
    """Round a stored decimal again for display, half away from zero."""
    c = _col(c)
    return F.round(c, digits).cast(f"decimal(28,{digits})")
