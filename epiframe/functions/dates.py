"""Date parsing and bucketing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ISO_DATE_SHAPE, _col

_MICROS_PER_DAY = 86_400_000_000


def to_iso_date(c) -> Column:
    """The date when the text is exactly a real ``yyyy-MM-dd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def is_iso_date(c) -> Column:
    """True exactly when ``to_iso_date`` gives a date; NULL text is False."""
    return F.coalesce(to_iso_date(c).isNotNull(), F.lit(False))


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(c), "month")


def month_label(c) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end`` as bigint."""
    return F.datediff(_col(end), _col(start)).cast("long")


def utc_day(ts) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def in_period(c, start, end) -> Column:
    """Date in ``[start, end]``, both ends inclusive."""
    c = _col(c)
    return c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
