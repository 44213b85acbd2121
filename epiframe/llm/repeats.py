"""Finds and removes long byte strings that a corpus repeats.

Texts are cut into overlapping pieces such that equal strings of the searched
length lie in pieces with the same anchor. Each anchor's pieces get a suffix
array with common-prefix lengths; a scan with a stack walks its intervals, and
those whose occurrences differ in the byte before are the maximal repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table, text_or_empty

LENGTH = 400
GRAM = 32  # bytes hashed at each position
CROWD = 20_000  # kinds of pieces of one anchor that one task takes, some 10 MB of text
CHUNK = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def pieces_of(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cuts the ``length``-byte strings of a text into runs that share an anchor.

    A string's anchor is its first gram of least hash, so equal strings have equal
    anchors at equal distances. Returns each run's anchor hash, first start,
    number of starts, distance from first start to anchor, and the hash of all its bytes.
    """
    keys, starts, counts, leads = [], [], [], []
    for base in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - base), base).astype(np.uint64)
        grams, width = part + np.uint64(1), 1
        factor = np.uint64(0x9E3779B97F4A7C15)
        while width < GRAM:
            grams = _mix(grams[:-width] * factor + grams[width:])
            width *= 2
        grams = (grams & ~np.uint64(2 * CHUNK - 1)) | np.arange(len(grams), dtype=np.uint64)
        need, width = length - GRAM + 1, 1
        while width * 2 <= need:
            grams = np.minimum(grams[:-width], grams[width:])
            width *= 2
        if width < need:
            grams = np.minimum(grams[:width - need], grams[need - width:])
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        keys.append((grams[first] >> np.uint64(21)).astype(np.int64))
        leads.append((grams[first] & np.uint64(2 * CHUNK - 1)).astype(np.int64) - first)
        starts.append(first + base)
        counts.append(np.diff(np.r_[first, len(grams)]))
    if not keys:
        return (np.zeros(0, np.int64),) * 5
    keys, starts, counts, leads = map(np.concatenate, (keys, starts, counts, leads))
    digest = xxhash.xxh3_64_intdigest
    marks = [digest(text[a:a + n + length - 1]) for a, n in zip(starts.tolist(), counts.tolist())]
    return keys, starts, counts, leads, np.array(marks, np.uint64).view(np.int64)


def _common(a: bytes, b: bytes, length: int) -> int:
    """Length of the common prefix, or 0 if it is below ``length``."""
    if a[:length] != b[:length]:
        return 0
    low, high = length, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(pieces: list[tuple[bytes, int, int]],
                    length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and occurrences ``(piece, start)`` of each maximal repeat of at least ``length`` bytes.

    ``pieces`` are strings with their number of starts and the distance from the first
    one to the anchor. Only starts at equal distances can repeat each other, so
    each distance has a suffix array of its own. Occurrences at a piece's first
    byte count as different before it, since that byte isn't known.
    """
    farthest = max(lead for _, _, lead in pieces)
    nearest = min(lead - starts for _, starts, lead in pieces) + 1
    for distance in range(nearest, farthest + 1):
        suffixes = sorted((text[lead - distance:], k, lead - distance) for k, (text, starts, lead) in enumerate(pieces)
                          if 0 <= lead - distance < starts)
        open_: list[tuple[int, int]] = []  # prefix length and first suffix of the intervals around the present one
        for at in range(1, len(suffixes) + 1):
            shared = _common(suffixes[at - 1][0], suffixes[at][0], length) if at < len(suffixes) else 0
            first = at - 1
            while open_ and open_[-1][0] > shared:
                depth, first = open_.pop()
                found = [(k, i) for _, k, i in suffixes[first:at]]
                before = {pieces[k][0][i - 1] if i else (k,) for k, i in found}
                if len(before) > 1:
                    yield depth, found
            if shared and (not open_ or open_[-1][0] < shared):
                open_.append((shared, first))


def text_key(text_col: str = "text") -> Column:
    return F.unhex(F.md5(text_or_empty(text_col).cast("binary")))


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with the bytes of ``text`` compressed, as they are to be shuffled."""
    at = texts.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
        for batch in batches:
            small = pa.array([pack(t.as_py()) for t in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [small if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return texts.mapInArrow(run, texts.schema)


def _cut_texts(texts: DataFrame, length: int) -> DataFrame:
    """``(key, row, copies)`` and lists of pieces for each distinct text; ``row`` is one that has it."""
    lists = {"anchors": "long", "starts": "int", "counts": "int", "leads": "int", "marks": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces_of(t.as_py(), length) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), batch.column("row"),
                *[pa.array([f[k].astype(t) for f in found], pa.list_(pa.from_numpy_dtype(t)))
                  for k, t in enumerate((np.int64, np.int32, np.int32, np.int32, np.int64))]], ["key", "row", *lists])

    rows = texts.where(F.octet_length("text") >= length).mapInArrow(
        run, ", ".join(["key binary, row long", *[f"{c} array<{t}>" for c, t in lists.items()]]))
    # Copies of a text are cut alike, so one set of pieces stands for all of them.
    return cut(rows.groupBy("key").agg(F.count("*").alias("copies"), F.min("row").alias("row"), *[
        F.first(c).alias(c) for c in lists]))


def _read_pieces(texts: DataFrame, rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` pieces, read from the row that ``rows`` names for their text."""
    asked = wanted.groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "kinds", "same", "start", "starts", "lead")).alias("asked")).join(rows, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, text, pieces in zip(*map(batch.column, ("key", "text", "asked"))):
                text, pieces = unpack(text.as_py()), pieces.as_py()
                yield pa.RecordBatch.from_pylist([
                    {"key": key.as_py(), **p, "piece": text[p["start"]:p["start"] + p["starts"] + length - 1]}
                    for p in pieces], schema)

    schema = pa.schema([("key", pa.binary()), ("anchor", pa.int64()), ("kinds", pa.int64()), ("same", pa.int64()),
                        ("start", pa.int32()), ("starts", pa.int32()), ("lead", pa.int32()), ("piece", pa.binary())])
    return _packed(texts).join(asked, ["key", "row"]).select("key", "text", "asked").mapInArrow(
        run, "key binary, anchor long, kinds long, same long, start int, starts int, lead int, piece binary")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes in as few spans as possible, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _repeats_by_anchor(pieces: DataFrame, length: int) -> DataFrame:
    """``(key, a, b)``: the spans of each text that maximal repeats among the pieces of one anchor cover."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[bytes, int, int]] = []
        for _, group in groupby(rows(batches), key=lambda r: r["anchor"]):
            group = list(group)
            covered: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for size, found in maximal_repeats([(r["piece"], r["starts"], r["lead"]) for r in group], length):
                for k, i in found:
                    covered[k].append((i, i + size))
            out += [(group[k]["key"], group[k]["start"] + a, group[k]["start"] + b)
                    for k, spans in covered.items() for a, b in _merged(spans)]
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(spans: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
        kinds = (("key", pa.binary()), ("a", pa.int64()), ("b", pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([s[i] for s in spans], t) for i, (_, t) in enumerate(kinds)],
                                          [n for n, _ in kinds])

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "key binary, a long, b long")


def _repeats_in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """Places of repeated strings of exactly ``length`` bytes, for anchors with too many kinds of pieces for one task.

    Each string is a row of its own here, and equal ones are counted before and after a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for r in batch.to_pylist():
                marks = np.array([digest(r["piece"][i:i + length]) for i in range(r["starts"])], np.uint64)
                n = r["starts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["anchor"]] * n, pa.int64()), pa.array(marks.view(np.int64)),
                    pa.array([r["same"]] * n, pa.int64()), pa.array([r["key"]] * n, pa.binary()),
                    pa.array(np.arange(n) + r["start"], pa.int64())], ["anchor", "mark", "same", "key", "start"])

    strings = cut(pieces.mapInArrow(run, "anchor long, mark long, same long, key binary, start long"))
    often = strings.groupBy("anchor", "mark").agg(F.sum("same").alias("n")).where("n > 1").drop("n")
    return strings.where("same = 1").join(often, ["anchor", "mark"]).select("key", "start")


def repeated_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH,
                   crowd: int = CROWD) -> DataFrame:
    """``(key, starts, ends)``: the byte ranges of each distinct text that repeated strings cover.

    ``key`` is ``text_key``. A string of ``length`` bytes is repeated if it also starts
    anywhere else, in the same text or another. Texts without one don't appear.
    """
    texts = docs.select(text_key(text_col).alias("key"), F.xxhash64(id_col).alias("row"),
                        text_or_empty(text_col).cast("binary").alias("text"))
    cut_texts = _cut_texts(texts, length)
    pieces = cut_texts.select("key", "copies", F.inline(F.arrays_zip("anchors", "starts", "counts", "leads", "marks"))).toDF(
        "key", "copies", "anchor", "start", "starts", "lead", "mark")
    kinds = cut(pieces.groupBy("anchor", "mark").agg(
        F.sum("copies").alias("same"), F.min(F.struct("key", "start", "starts", "lead")).alias("at")))
    size = F.lit(length - 1)
    whole = pieces.join(kinds.where("same > 1").select("anchor", "mark"), ["anchor", "mark"]).select(
        "key", F.col("start").alias("a"), (F.col("start") + F.col("starts") + size).alias("b"))
    # Pieces that occur once may still share strings with other pieces of their anchor.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("same").alias("least")).where(
        "kinds > 1 and least = 1").drop("least")
    wanted = kinds.join(mixed, "anchor").select("anchor", "kinds", "same", "at.*")
    found = _read_pieces(texts, cut_texts.select("key", "row"), wanted, length)
    crowded = bool(mixed.where(F.col("kinds") > crowd).head(1))
    found = cut(found) if crowded else found
    parts = _repeats_by_anchor(found.where(F.col("kinds") <= crowd), length)
    if crowded:
        parts = parts.unionByName(_repeats_in_crowds(found.where(F.col("kinds") > crowd), length).select(
            "key", F.col("start").alias("a"), (F.col("start") + length).alias("b")))
    return whole.unionByName(parts).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("a", "b"))).alias("spans")).mapInArrow(
        _merge_spans, "key binary, starts array<long>, ends array<long>")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends = [], []
        for spans in batch.column("spans"):
            flat = spans.values.flatten()
            a, b = (c.to_numpy(zero_copy_only=False) for c in flat)
            reach = np.maximum.accumulate(b)
            new = np.r_[True, a[1:] > reach[:-1]]
            starts.append(a[new])
            ends.append(reach[np.r_[np.flatnonzero(new)[1:] - 1, len(a) - 1]])
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(starts, kind), pa.array(ends, kind)],
                                         ["key", "starts", "ends"])


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH,
                   crowd: int = CROWD) -> DataFrame:
    """``(id, n_bytes, starts, ends, kept)`` for each row of ``docs``.

    ``kept`` has the UTF-8 bytes outside all repeated strings of ``length`` bytes, and
    ``starts`` and ``ends`` bound what is removed. Null texts count as empty.
    """
    spans = cut(repeated_spans(docs, text_col, id_col, length, crowd))
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"),
                       text_or_empty(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, kept = [], []
            for text, starts, ends in zip(*map(batch.column, ("text", "starts", "ends"))):
                text = unpack(text.as_py())
                sizes.append(len(text))
                edges = [0, *(x for pair in zip(starts.as_py() or (), ends.as_py() or ()) for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 batch.column("starts"), batch.column("ends"), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "starts", "ends", "kept"])

    none = F.array().cast("array<long>")
    joined = _packed(rows).join(spans, "key", "left").select("id", "text", F.coalesce("starts", none).alias("starts"),
                                                    F.coalesce("ends", none).alias("ends"))
    schema = joined.select("id", F.lit(0).cast("long").alias("n_bytes"), "starts", "ends", F.col("text").alias("kept")).schema
    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left after its repeated strings are removed, as a digest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
