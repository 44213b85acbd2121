"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits. Covering tables look up fingerprints under bit
masks that are built so that any two fingerprints within the radius agree
under at least one mask: no close pair is missed, unlike with random masks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import cut, read_table
from .graph import components

BITS = 64
SEED = 42
RADIUS = 2
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of a UTF-8 text; 0 without words.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for each row; texts without words, null ones included, get fingerprint 0."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = [simhash(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    schema = StructType([StructField("id", source.schema["id"].dataType), StructField("fingerprint", LongType())])
    return source.mapInArrow(run, schema)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks such that any ``radius`` bit positions are all outside at least one of them.

    Bit i carries a non-zero vector of radius + 1 binary digits. The mask of a
    vector v holds the bits whose vector has odd overlap with v. Vectors of
    ``radius`` positions can't span the space, so some v is orthogonal to all.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(marks: DataFrame) -> DataFrame:
    """Links ``(fingerprint, other)`` that connect all distinct fingerprints at most two bits apart.

    Fingerprints that share a covering table's bucket are compared through the
    values one flipped bit away from them: two fingerprints meet at such a
    value exactly if they differ in two bits at most, and at most 65
    fingerprints can meet at one. So a crowded bucket costs its size, not its
    square, and no group of unbounded size forms anywhere.
    """
    masks = covering_masks(RADIUS)
    tables = marks.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(t).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(masks)])))
    crowded = (tables.groupBy("slot", "key").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
               .where("lo <> hi").select("slot", "key"))
    # Within a bucket only the bits outside its table's mask can differ.
    flips = F.array(*[F.array(*[F.lit(_signed(b)).cast("long") for b in [0, *(1 << i for i in range(BITS) if not m >> i & 1)]])
                      for m in masks])
    near = tables.join(crowded, ["slot", "key"], "left_semi").select(
        "fingerprint", F.explode(F.get(flips, F.col("slot"))).alias("flip"))
    met = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")).agg(
        F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return met.select(F.explode("all").alias("fingerprint"), F.array_min("all").alias("other")).where(
        "fingerprint <> other").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint, component)`` for each row of ``docs``.

    ``component`` is the smallest id among the documents reachable over links
    of at most two bits, itself included. Rows with a null id take part
    but never name a component; one without any named relative has a null one.
    """
    marks = cut(fingerprints(docs, id_col, text_col, shingle_words))
    roots = components(close_links(marks), "fingerprint", "other")
    named = marks.groupBy("fingerprint").agg(F.min("id").alias("first"))
    named = named.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = cut(named)
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    return marks.join(named.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Rows of ``docs`` that lead their near-duplicate group, with unchanged columns.

    The leader has the group's smallest id; rows that repeat its id stay too,
    and so do rows whose group has no id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words)
    followers = found.where("id <> component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(followers, id_col, "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
