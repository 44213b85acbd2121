"""Links documents whose sets of word shingles are at least 80% alike, by a grouped prefix join.

Shingles have one order, rare ones first. Two sets can only be that alike if they share
a shingle among the first of each (its prefix), of which there are about a fifth.
Documents of one size with the same prefix form a group: groups are paired and
filtered by size and position before any members are compared.

Only what each document can reach matters, so pairs within a part that is linked already are never looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from .common import read_table
from .graph import components

SHINGLE_WORDS = 5
PERCENT = 80
BAND = math.log(1.06)  # sizes are looked up in bands, each 6% wide
BITS = 512  # of a set's outline, in which each shingle sets one
FEW = 1_000_000  # ids that may be broadcast


def shingles(text: bytes, words: int) -> np.ndarray:
    """Rising hashes of the distinct word shingles of a UTF-8 text; fewer words make one shingle, and none make none."""
    found, digest = text.lower().split(), xxhash.xxh3_64_intdigest
    starts = range(max(1, len(found) - words + 1) if found else 0)
    return np.unique(np.array([digest(b" ".join(found[i:i + words])) for i in starts], np.uint64))


def _sets(docs: DataFrame, words: int, share: int) -> DataFrame:
    """``(id, size, mark, outline, hashes)``: one in ``share`` of each row's shingle hashes, chosen by value.

    ``mark`` tells different sets apart; sets without shingles have a null one.
    ``outline`` has a bit for each shingle, which several may share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64((2 ** 64 - 1) // share)
        for batch in batches:
            sizes, marks, outlines, hashes = [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingles(text.as_py() or b"", words)
                sizes.append(len(found))
                marks.append(xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None)
                bits = np.zeros(BITS, np.uint8)
                bits[found % np.uint64(BITS)] = 1
                outlines.append(np.packbits(bits).view(np.int64))
                hashes.append(found[found <= limit].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.string()),
                 pa.array(outlines, pa.list_(pa.int64())), pa.array(hashes, pa.list_(pa.int64()))],
                ["id", "size", "mark", "outline", "hashes"])

    schema = docs.select("id", F.lit(0).cast("long").alias("size"), F.lit(None).cast("string").alias("mark"),
                         *[F.array().cast("array<long>").alias(c) for c in ("outline", "hashes")]).schema
    return docs.select("id", "text").mapInArrow(run, schema)


def _prefix(size: str, percent: int, partner: Column | None = None) -> Column:
    """Shingles that a set can lack and still be like one of at least ``partner`` shingles, and one more."""
    least = F.col(size) * percent / 100 if partner is None else (F.col(size) + partner) * percent / (100 + percent)
    return F.col(size) - F.ceil(least) + 1


def _band(size: Column) -> Column:
    return F.floor(F.log(size) / BAND)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _without_partner(sets: DataFrame, percent: int) -> DataFrame:
    """Marks of sets with a whole prefix of shingles that no other set has. Counted on part of the shingles, so others may have none either."""
    own = sets.select(F.xxhash64("mark").alias("set"), F.explode("hashes").alias("shingle")).groupBy("shingle").agg(
        F.min("set").alias("set"), F.max("set").alias("last")).where("set = last").groupBy("set").agg(F.count("*").alias("own"))
    sizes = sets.where("mark is not null").select("mark", "size").distinct()
    return sizes.join(own, F.xxhash64("mark") == F.col("set")).where(F.col("own") >= _prefix("size", percent)).select("mark")


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(mark, size, outline, shared, prefix, cohort, typical)`` of sets that may have a partner.

    ``shared`` are the shingles that other sets have too, rare ones first, and
    ``prefix`` those of them in the set's prefix. Sets of one size and prefix are a
    cohort. ``typical`` is higher the more sets have its shingles: the original of many near copies leads them.
    """
    rows = sets.select("mark", "size", F.explode("hashes").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    found = rows.join(shared, "shingle").groupBy("mark", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # Shingles of this set alone come first in the order.
    left = _prefix("size", percent) - (F.col("size") - F.size("shared"))
    prefix = F.slice("shared", 1, F.greatest(left, F.lit(0)).cast("int"))["shingle"]
    return (found.join(sets.select("mark", "outline"), "mark").select("mark", "size", "outline", F.col("shared")["shingle"].alias("shared"), prefix.alias("prefix"),
                         (F.aggregate(F.col("shared")["n"], F.lit(0).cast("long"), lambda a, b: a + b) / F.col("size")).alias("typical")).where("size(prefix) > 0")
            .withColumn("cohort", F.concat_ws("-", "size", F.xxhash64("prefix"), F.xxhash64(F.reverse("prefix")))))


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b, most)``: pairs whose outlines allow them to be alike, with the most shingles they can share. Sets themselves don't move for this."""
    sets = sets.select("mark", F.struct("size", "outline").alias("set"))
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    # Each bit that only one outline has stands for a shingle that the other set lacks.
    apart = sum((F.bit_count(F.col("set_a.outline")[i].bitwiseXOR(F.col("set_b.outline")[i])) for i in range(BITS // 64)), F.lit(0))
    sizes = F.col("set_a.size") + F.col("set_b.size")
    return both.select("a", "b", ((sizes - apart) / 2).alias("most"), sizes.alias("sizes")).where(
        F.col("most") * (100 + percent) >= percent * F.col("sizes")).drop("sizes")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``(a, b)`` of marks whose whole sets are alike."""
    sets = sets.select("mark", "size", "shared")
    both = (pairs.select("a", "b").join(sets.toDF("a", "size_a", "shared_a"), "a").join(sets.toDF("b", "size_b", "shared_b"), "b"))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def _best(pairs: DataFrame) -> DataFrame:
    """The likeliest partner of each first member."""
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("most", "b")).alias("b"))


def _first_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links of each cohort's members to its most typical one, and of that to the likeliest of those most typical for its prefix shingles."""
    most_typical = F.max_by("mark", F.struct("typical", "mark"))
    leaders = sets.groupBy("cohort").agg(most_typical.alias("leader"))
    within = sets.join(leaders, "cohort").select(F.col("mark").alias("a"), F.col("leader").alias("b"))
    entries = sets.join(leaders, F.col("mark") == F.col("leader")).select("mark", "typical", F.explode("prefix").alias("shingle"))
    between = entries.join(entries.groupBy("shingle").agg(most_typical.alias("pivot")), "shingle").select(
        F.col("mark").alias("a"), F.col("pivot").alias("b")).where("a <> b").distinct()
    return _linked(within.where("a <> b").unionByName(_best(_likely(between, sets, percent))).distinct(), sets, percent)


def _entries(cohorts: DataFrame, percent: int) -> DataFrame:
    """Where cohorts can meet: ``(shingle, band, longer, entry)``.

    Of two alike sets the shorter has a common shingle in a prefix half as long, and
    the longer in one that depends on the other's size, so it has a prefix for each band of sizes.
    """
    own = F.col("size") - F.col("n_shared")
    lowest = F.greatest(F.exp(F.col("band") * BAND) - 1, F.col("size") * percent / 100)
    bands = F.explode(F.sequence(_band(F.ceil(F.col("size") * percent / 100)), _band(F.col("size")))).alias("band")
    shorter = cohorts.select("*", _band(F.col("size")).alias("band"), F.lit(False).alias("longer"),
                             _prefix("size", percent, F.col("size")).alias("length"))
    longer = cohorts.select("*", bands, F.lit(True).alias("longer")).withColumn("length", _prefix("size", percent, lowest))
    reach = F.slice("prefix", 1, F.greatest(F.col("length") - own, F.lit(0)).cast("int"))
    return shorter.unionByName(longer).select("size", "cohort", "part", "n_shared", "band", "longer", F.posexplode(reach).alias("at", "shingle")).select(
        "shingle", "band", "longer", "part",
        F.struct("size", "cohort", "part", "at", (F.col("n_shared") - F.col("at") - 1).alias("left")).alias("entry"))


def _other_pairs(sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that share a prefix shingle, lie in different parts of the graph so far, and may be alike by size and position.

    Of each shingle's cohorts, only those outside its largest part look for partners.
    """
    placed = sets.join(parts, "mark", "left").withColumn("part", F.coalesce("part", "mark"))
    entries = _entries(placed.select("cohort", "part", "size", "prefix", F.size("shared").alias("n_shared")).distinct(), percent)
    meeting = ["shingle", "band"]
    sizes = entries.groupBy(*meeting, "part").agg(F.count("*").alias("n"))
    split = sizes.groupBy(*meeting).agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    seekers = entries.join(split, meeting).where("part <> largest").select(
        *meeting, (~F.col("longer")).alias("longer"), "largest", F.col("entry").alias("seeker"))
    least = (F.col("seeker.size") + F.col("entry.size")) * percent / (100 + percent)
    reachable = F.least("seeker.at", "entry.at") + 1 + F.least("seeker.left", "entry.left") >= least
    # The side that is to be longer is so, or comes later of two as long. Two seekers meet once.
    in_order = F.when(F.col("longer"), F.col("seeker") < F.col("entry")).otherwise(F.col("entry") < F.col("seeker"))
    once = (F.col("entry.part") == F.col("largest")) | F.col("longer")
    met = seekers.join(entries.drop("part"), [*meeting, "longer"]).where(
        (F.col("seeker.part") != F.col("entry.part")) & in_order & once & reachable)
    # Beyond the last shingle that both prefixes have, at most the shorter rest can be common.
    most = F.count("*") + F.min(F.least("a.left", "b.left"))
    key = ["part_a", "cohort_a", "part_b", "cohort_b"]
    pairs = met.select(F.least("seeker", "entry").alias("a"), F.greatest("seeker", "entry").alias("b")).groupBy(
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("part", "cohort", "size")]).agg(most.alias("most")).where(
        F.col("most") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))).select(*key)
    members = placed.select("mark", "cohort", "part")
    return (pairs.join(members.toDF("a", "cohort_a", "part_a"), ["cohort_a", "part_a"])
            .join(members.toDF("b", "cohort_b", "part_b"), ["cohort_b", "part_b"]).select("a", "b"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                  percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component)`` for each row of ``docs``.

    Texts link when ``percent`` of all their shingles are common to both.
    ``component`` is the smallest id reachable over links, itself included.
    Texts without words, null ones included, link with nothing. Rows with a null id take part but never name a component.
    """
    folder = fresh_folder(docs.sparkSession, "similar-texts")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = _stored(_sets(texts, words, share=3), folder, "sets")
    known = sets.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"))
    seeking = _stored(known.join(_without_partner(sets, percent), "mark", "left_anti"), folder, "seeking")
    ids = seeking.where("id is not null").select("id").distinct()
    # Texts without an id can't be looked up, so all of them go on.
    chosen = texts.join(F.broadcast(ids) if seeking.count() <= FEW else ids, "id", "left_semi").unionByName(texts.where("id is null"))
    whole = _stored(_sets(chosen, words, share=1).where("mark is not null").dropDuplicates(["mark"]), folder, "whole")
    members = _stored(_with_prefixes(whole, percent), folder, "members")
    links = _stored(_first_links(members, percent), folder, "first-links")
    parts = _stored(components(links, "a", "b").toDF("mark", "part"), folder, "parts")
    # Most parts join through their likeliest pairs, so few of the others need a look.
    pairs = _stored(_likely(_other_pairs(members, parts, percent), members, percent), folder, "pairs")
    links = _stored(links.unionByName(_linked(_best(pairs), members, percent)), folder, "likely-links")
    parts = _stored(components(links, "a", "b").toDF("mark", "part"), folder, "larger-parts")
    part_a, part_b = (F.coalesce(f"part_{side}", side) for side in "ab")
    apart = pairs.join(parts.toDF("a", "part_a"), "a", "left").join(parts.toDF("b", "part_b"), "b", "left").where(part_a != part_b)
    more = _stored(_linked(apart, members, percent), folder, "last-links")
    roots = components(links.unionByName(more), "a", "b").toDF("mark", "root")
    named = _stored(known.select("mark", "id").join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark")), folder, "named")
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.join(smallest, "root").select("mark", "component")
    linked = sets.where("mark is not null").join(named, "mark").select("id", F.col("size").alias("n_shingles"), "component")
    return linked.unionByName(sets.where("mark is null").select("id", F.col("size").alias("n_shingles"), F.col("id").alias("component")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its distinct shingles and the smallest id among those it is linked with."""
    return similar_texts(read_table(spark, tables_dir, "documents")).withColumnsRenamed({"id": "doc_id", "component": "component_id"})
