"""Document fingerprints that estimate how much of one text another contains.

A sketch keeps the shingle hashes below a fixed fraction of the hash range, so the
same shingles are kept in every text, however unequal their lengths, and the sketch of a union is
the union of sketches. Estimates for texts of few words are rough; a fraction of 1
keeps every hash and makes them exact. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.5
_BITS = 48  # of a hash: two texts of 100,000 shingles share one by chance in 1 of 28,000 cases


def add_sketch(df: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS,
               fraction: float = KEPT_FRACTION) -> DataFrame:
    """``df`` with an array column ``name``: the sorted distinct hashes of the text's kept shingles.

    A text with fewer words is one shingle. Where a lower ``fraction`` would keep no
    hash, the smallest is kept, so only texts without words, null ones included, have
    an empty sketch. Such a text may not be found in longer ones. A column of that
    name is replaced.
    """
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    df = df.withColumn(words, F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")))
    last = F.greatest(F.size(words) - shingle_words, F.lit(0))
    df = df.withColumn(hashes, F.when(F.col(words).isNotNull(), F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(F.col(words), i + k) for k in range(shingle_words)]), 64 - _BITS))))
    limit = int(2 ** _BITS * fraction) - 1
    low = F.filter(hashes, lambda h: h <= limit)
    df = df.withColumn(name, F.coalesce(
        F.array_sort(F.array_distinct(F.when(F.array_min(hashes) <= limit, low)
                                      .otherwise(F.array(F.array_min(hashes))))),
        F.array().cast("array<bigint>")))
    df = df.withColumn(name, F.when(F.col(words).isNull(), F.array().cast("array<bigint>")).otherwise(F.col(name)))
    return df.drop(words, hashes)


def merge(a: str, b: str) -> Column:
    """Sketch of two texts together."""
    return F.array_sort(F.array_union(a, b))


def contained(part: str, whole: str) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has; 1 for an empty part."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(a: str, b: str) -> Column:
    """Estimated share of the smaller text found in the other, 0 to 1; 0 if just one of them is empty."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(F.size(a) + F.size(b) == 0, 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / smaller))


def as_text(sketch: str) -> Column:
    """A sketch as Base64 text, eight characters for each hash."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), _BITS // 4, "0")), "")))
