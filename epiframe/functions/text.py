"""Text predicates and normalisers, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, nothing else.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A date written yyyy-MM-dd with ASCII digits only.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL or exactly the empty string; spaces are not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def normalize_text(c, default: str | None = None) -> Column:
    """Trim spaces; when ``default`` is given, NULL or '' becomes the default.

    Trimming happens after the blank test, so a value of only spaces becomes ''.
    """
    c = _col(c)
    trimmed = F.trim(c)
    if default is None:
        return trimmed
    return F.when(is_blank(c), F.lit(default)).otherwise(trimmed)


def text_shape(c, position: int = 5) -> tuple[Column, Column]:
    """Length of the text and its character at a 1-based position.

    The character is '' when the text is shorter; both are NULL for NULL.
    """
    c = _col(c)
    return F.length(c).cast("long"), F.substring(c, position, 1)


def looks_numeric(c, strict: bool = False) -> Column:
    """Whether the text starts with an ASCII digit, or (strict) is only digits.

    NULL stays NULL, so a filter on the negation never flags a NULL by itself.
    """
    c = _col(c)
    pattern = r"^[0-9]+\z" if strict else r"^[0-9]"
    return c.rlike(pattern)


def pack_texts(*cols) -> Column:
    """Several texts as one, which sorts as the texts would one after the other, NULLs last.

    A row takes much less room with one text than with many short ones.
    """
    # Characters 0 and 1 are written as two, so that 0 only ends a text.
    plain = [F.replace(F.replace(_col(c), F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01")) for c in cols]
    return F.concat_ws("\x00", *[F.coalesce(F.concat(F.lit("+"), c), F.lit("-")) for c in plain])


def unpack_texts(packed, n: int) -> list[Column]:
    """The ``n`` texts of ``pack_texts``."""
    fields = F.split(_col(packed), "\x00")
    return [F.when(f != "-", F.replace(F.replace(F.substring(f, 2, 2 ** 31 - 1), F.lit("\x01\x01"), F.lit("\x00")),
                                       F.lit("\x01\x02"), F.lit("\x01"))) for f in (fields[i] for i in range(n))]
