"""Finds benchmark passages in documents by winnowing.

The fingerprint of a run of words is the least hash among its k-grams. Equal
runs have equal fingerprints, so no shared run is missed; runs with a known
fingerprint are then compared word by word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .common import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
BLOCK_BYTES = 4 << 20

# Words are runs of ASCII letters (lower-cased), digits and all non-ASCII characters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def window_marks(words: np.ndarray, length: int) -> np.ndarray:
    """Winnowing fingerprint of each window of ``length`` words, given the words' hashes."""
    gram = min(GRAM_WORDS, length)
    if len(words) < length:
        return words[:0]
    count = len(words) - gram + 1
    grams = np.zeros(count, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    count = len(words) - length + 1
    least = grams[:count]
    for k in range(1, length - gram + 1):
        least = np.minimum(least, grams[k:k + count])
    return least


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class PassageIndex:
    """Windows of benchmark items: fingerprints to find them and their words to confirm them.

    Built in each Python worker, since the hashes of ``bytes`` hold for one process.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.owners: dict[int, dict[bytes, set[str | None]]] = {}
        marks: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            words = split_words(text)
            if not words:
                continue
            length = min(window_words, len(words))
            found = self.owners.setdefault(length, {})
            for i in range(len(words) - length + 1):
                found.setdefault(b" ".join(words[i:i + length]), set()).add(item)
            marks.setdefault(length, []).append(window_marks(_hashes(words), length))
        self.marks = {length: np.unique(np.concatenate(m)) for length, m in marks.items()}

    def find(self, words: list[bytes], hit: np.ndarray) -> set:
        """Set ``hit`` for the words inside known windows; returns the items these belong to."""
        items: set = set()
        hashes = _hashes(words)
        for length, known in self.marks.items():
            marks = window_marks(hashes, length)
            at = np.minimum(np.searchsorted(known, marks), len(known) - 1)
            for i in np.flatnonzero(known[at] == marks).tolist():
                owners = self.owners[length].get(b" ".join(words[i:i + length]))
                if owners:
                    hit[i:i + length] = True
                    items |= owners
        return items


_latest: dict[str, PassageIndex] = {}


def _index(key: str, block: Broadcast, window_words: int) -> PassageIndex:
    """The index of a block, which a worker keeps for its next tasks."""
    if key not in _latest:
        _latest.clear()
        _latest[key] = PassageIndex(block.value, window_words)
    return _latest[key]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in lists of at most ``BLOCK_BYTES`` of text, or one longer item each."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        text = (text or "").encode()
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, starts, ends, items)`` for each row of ``docs``.

    ``starts`` and ``ends`` bound the runs of words inside any window of
    ``window_words`` words that a benchmark item has too; an item of fewer words is one
    window. ``items`` are the distinct non-null ids of these items as text. Null texts have no
    words. The benchmark goes to the executors in blocks of bounded size, each of which
    is held against all documents within the same scan, so documents are never shuffled.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _blocks(items)]
    numbers = ArrayType(IntegerType())
    fields = [source.schema["id"], StructField("text", source.schema["text"].dataType),
              StructField("n_words", IntegerType()), StructField("starts", numbers), StructField("ends", numbers),
              StructField("items", ArrayType(StringType()))]
    found = source
    for k, block in enumerate(blocks):
        last = k == len(blocks) - 1
        kept = [f for f in fields if not (last and f.name == "text")]
        found = found.mapInArrow(_marker(block, window_words, [f.name for f in kept]), StructType(kept))
    return found


_KINDS = {"n_words": pa.int32(), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()),
          "items": pa.list_(pa.string())}


def _marker(block: Broadcast, window_words: int, names: list[str]):
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(key, block, window_words)
        for batch in batches:
            earlier = batch.select(["starts", "ends", "items"]).to_pylist() if "starts" in batch.schema.names else None
            out: dict[str, list] = {"n_words": [], "starts": [], "ends": [], "items": []}
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = split_words(text.as_py() or b"")
                hit = np.zeros(len(words) + 2, bool)
                items = set()
                if earlier:
                    items.update(earlier[i]["items"])
                    for a, b in zip(earlier[i]["starts"], earlier[i]["ends"]):
                        hit[a + 1:b + 1] = True
                items |= index.find(words, hit[1:-1])
                edges = np.flatnonzero(hit[1:] != hit[:-1])
                out["n_words"].append(len(words))
                out["starts"].append(edges[::2].tolist())
                out["ends"].append(edges[1::2].tolist())
                out["items"].append([x for x in items if x is not None])
            given = {"id": batch.column("id"), "text": batch.column("text")}
            yield pa.RecordBatch.from_arrays([given[n] if n in given else pa.array(out[n], _KINDS[n]) for n in names],
                                             names)
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Rows of ``docs`` that share no window with a benchmark item, unchanged and without a shuffle."""
    at = docs.columns.index(text_col)

    def keep_clean(block: Broadcast):
        key = uuid.uuid4().hex

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(key, block, window_words)
            for batch in batches:
                split = (split_words(t.as_py() or b"") for t in batch.column(at).cast(pa.binary()))
                yield batch.filter(pa.array([not index.find(w, np.zeros(len(w), bool)) for w in split], pa.bool_()))
        return run

    for items in _blocks(benchmark.select(F.col(item_col).cast("string"), item_text_col)):
        docs = docs.mapInArrow(keep_clean(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of words, those that benchmark items share, and a digest of these items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0), lambda x, y: x + y).cast("long")
    listed = F.array_join(F.array_sort("items"), ",")
    return found.select(F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
