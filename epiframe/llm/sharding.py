"""Even shards of a corpus through fixed virtual slots.

Records hash into a fixed number of slots. A small versioned table says which
shard owns each slot. Rebalancing edits that table: it moves a few slots from
full shards to emptier ones, and every record in other slots stays put.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_folder
from .common import read_table, text_or_empty

SLOTS = 4096
ROW_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """Owner of each slot, and the number of rows of the slots before it in its shard."""

    version: int
    shards: list[int]
    first_positions: list[int]


def record_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) plus a fixed cost for the row."""
    return (F.octet_length(text_or_empty(text_col)) + ROW_BYTES).cast("long")


def slot_of(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """Virtual slot of a record by its id, or by its text where the id is null."""
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))
    return F.pmod(key, F.lit(slots)).cast("int")


def place_slots(sizes: list[int], shards: int, before: list[int] | None = None, tolerance: float = 0.02) -> list[int]:
    """Shard of each slot, so that the shards' bytes come near each other.

    Without an earlier placement the largest slots are dealt first, each to the
    emptiest shard. With one, slots leave the fullest shard for the emptiest
    until the two differ by at most ``tolerance`` of a mean shard or no move helps.
    """
    order = sorted(range(len(sizes)), key=lambda s: (-sizes[s], s))
    if before is None:
        owner = [0] * len(sizes)
        heap = [(0, k) for k in range(shards)]
        for slot in order:
            load, shard = heapq.heappop(heap)
            owner[slot] = shard
            heapq.heappush(heap, (load + sizes[slot], shard))
        return owner
    owner = [k if k < shards else -1 for k in before]
    loads = [0] * shards
    for slot in order:
        if owner[slot] >= 0:
            loads[owner[slot]] += sizes[slot]
    for slot in order:
        if owner[slot] < 0:
            owner[slot] = loads.index(min(loads))
            loads[owner[slot]] += sizes[slot]
    allowed = tolerance * sum(loads) / shards
    while (gap := max(loads) - min(loads)) > allowed:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        move = next((s for s in order if owner[s] == full and 0 < sizes[s] <= gap / 2), None)
        if move is None:
            break
        owner[move] = empty
        loads[full] -= sizes[move]
        loads[empty] += sizes[move]
    return owner


def _by_slot(values: list[int], kind: str) -> Column:
    """The value of each row's slot, from a constant of one number per slot."""
    return F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("virtual_slot"))


def balance(spark: SparkSession, records: DataFrame, shards: int, map_folder: str) -> SlotMap:
    """Weigh the slots of ``records(virtual_slot, size)`` and store the next version of the slot map.

    The driver receives one row per slot, whatever the size of the corpus. The
    first version places all slots; later ones edit the one before.
    """
    sizes, rows = [0] * SLOTS, [0] * SLOTS
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    for slot, size, count in totals.collect():
        sizes[slot], rows[slot] = size, count
    earlier = latest_version(spark, map_folder)
    version = earlier[0] + 1 if earlier else 1
    owner = place_slots(sizes, shards, earlier[1] if earlier else None)
    spark.range(0, SLOTS, 1, 1).select(F.col("id").cast("int").alias("virtual_slot")).select(
        F.lit(version).alias("version"), "virtual_slot", _by_slot(owner, "int").alias("shard"),
        _by_slot(sizes, "bigint").alias("bytes")).write.mode("append").parquet(map_folder)
    filled, first = [0] * shards, [0] * SLOTS
    for slot in range(SLOTS):
        first[slot] = filled[owner[slot]]
        filled[owner[slot]] += rows[slot]
    return SlotMap(version, owner, first)


def latest_version(spark: SparkSession, map_folder: str) -> tuple[int, list[int]] | None:
    """Version number and owners of the newest slot map in a folder, or None where there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(map_folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    kept = spark.read.parquet(map_folder)
    newest = kept.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return newest, [r.shard for r in kept.where(F.col("version") == newest).orderBy("virtual_slot").select("shard").collect()]


def add_shards(docs: DataFrame, shards: int, map_folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` column, which replaces one of that name. Nothing is shuffled but slot totals."""
    slot = slot_of(id_col, text_col)
    known = balance(docs.sparkSession, docs.select(slot.alias("virtual_slot"), record_bytes(text_col).alias("size")),
                    shards, map_folder)
    owners = F.from_json(F.lit(json.dumps(known.shards)), "array<int>")
    return docs.withColumn("shard", F.get(owners, slot))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document with its shard and its gapless position there, shards holding nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    records = docs.select("doc_id", record_bytes().alias("size"), F.crc32(text_or_empty()).alias("text_crc32"),
                          slot_of().alias("virtual_slot"))
    known = balance(spark, records, shards, fresh_folder(spark, "slot-map"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), _by_slot(known.shards, "int").alias("shard"),
        (_by_slot(known.first_positions, "bigint") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
