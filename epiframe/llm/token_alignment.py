"""Aligns the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens end at rising byte offsets. Where tokens of both end
together, the text falls into groups, and those two tokens are linked. Counted
over a corpus, links say which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_folder
from .chat_tree import SPLIT_PATTERN, tokenizer
from .common import read_table

COMMON_LINKS = 1 << 18  # most frequent links, which every task looks up itself; others are joined
TEXTS_AT_ONCE = 256
CACHED_WORDS = 300_000
WORD_START = "▁"

Encoder = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]  # ids of texts, and the bytes of each id


def _by_words(split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """Encodes texts whose tokens never cross the parts that ``split`` makes, each different part once while it is remembered."""
    known: dict[str, list[int]] = {}

    def run(texts: list[str]) -> list[list[int]]:
        parts = [split(t) for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list({w for words in parts for w in words if w not in known})
        known.update(zip(new, encode(new)))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in parts]

    return run


@functools.lru_cache(maxsize=1)
def byte_pairs(rank_file: str) -> Encoder:
    """A byte-level vocabulary file of ranks."""
    model = tokenizer(rank_file)
    size = model.n_vocab
    pieces = [b""] * size
    for i in range(size):
        try:
            pieces[i] = model.decode_single_token_bytes(i)
        except KeyError:  # an id without a token
            pass
    return _by_words(regex.compile(SPLIT_PATTERN).findall, lambda words: [model.encode_ordinary(w) for w in words]), pieces


@functools.lru_cache(maxsize=1)
def word_pieces(model_file: str) -> Encoder:
    """A SentencePiece vocabulary file. Its tokenizer puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace(WORD_START, " ").encode() for i, n in enumerate(names)]
    if any(WORD_START in n.lstrip(WORD_START) for n in names):  # tokens may reach over several words
        return lambda texts: model.encode([t[1:] for t in texts], num_threads=1), pieces
    # A single space at the end stays with its word: alone it would be the space that the tokenizer adds itself.
    return _by_words(re.compile(r" +[^ ]*(?: \Z)?").findall, lambda words: model.encode([w[1:] for w in words], num_threads=1)), pieces


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in two rising lists that hold the same value.

    After a match both lists often go on alike: ever longer stretches are then
    compared at the present shift between the lists, until they differ. Elsewhere the
    list that is behind moves on, which changes the shift.
    """
    in_a, in_b = [], []
    i, j, alike = 0, 0, False
    while i < len(a) and j < len(b):
        if a[i] < b[j]:
            i += 1
            alike = False
        elif a[i] > b[j]:
            j += 1
            alike = False
        else:
            if alike:  # the second match in a row starts a run
                step = 1
                while i + step <= len(a) and a[i:i + step] == b[j:j + step]:
                    in_a += range(i, i + step)
                    in_b += range(j, j + step)
                    i, j, step = i + step, j + step, step * 2
                alike = False
            else:
                in_a.append(i)
                in_b.append(j)
                i, j, alike = i + 1, j + 1, True
    return in_a, in_b


def _aligned(text: str, a: list[int], b: list[int], first: list[bytes], second: list[bytes], names: list[str]) -> tuple:
    """Counts of tokens and groups, the groups as text, and the distinct linked ids with their numbers."""
    bytes_a, bytes_b = [first[t] for t in a], [second[t] for t in b]
    whole = text.encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return 0, 0, 0, "", [], [], []
    in_a, in_b = common_ends(list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b))))
    words_a, words_b = [names[t] for t in a], [names[t] for t in b]
    groups, i, j = [], 0, 0
    for p, q in zip(in_a, in_b):
        if p == i and q == j:
            groups.append(words_a[i] + "|" + words_b[j])
        else:
            groups.append(",".join(words_a[i:p + 1]) + "|" + ",".join(words_b[j:q + 1]))
        i, j = p + 1, q + 1
    links = np.array(a, np.int64)[in_a] << 32 | np.array(b, np.int64)[in_b]
    links, times = np.unique(links, return_counts=True)
    return len(a), len(b), len(in_a), ";".join(groups), links >> 32, links & 0xFFFFFFFF, times


ALIGNED = {"n_first": pa.int64(), "n_second": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(),
           "firsts": pa.list_(pa.int32()), "seconds": pa.list_(pa.int32()), "times": pa.list_(pa.int32())}


def align(docs: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Tokens and groups of each text under two tokenizers, which tasks load by calling ``first`` and ``second``.

    Columns: ``id``; ``n_first``, ``n_second`` and ``n_groups``; ``groups`` as text, like ``5,6|7;8|9`` for the ids
    on both sides; and the distinct linked pairs ``firsts``, ``seconds`` with their number of ``times``. A space comes before each
    text. Null and empty texts, and those that a tokenizer doesn't give back as they were, have no tokens.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_first, bytes_first), (encode_second, bytes_second) = first(), second()
        names = [str(i) for i in range(max(len(bytes_first), len(bytes_second)))]
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = [" " + t if t else "" for t in batch.column(1).to_pylist()]
                rows = [_aligned(t, a, b, bytes_first, bytes_second, names)
                        for t, a, b in zip(texts, encode_first(texts), encode_second(texts))]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), ALIGNED.values())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *ALIGNED])

    number, numbers = F.lit(0).cast("long"), F.array().cast("array<int>")
    empty = {"n_first": number, "n_second": number, "n_groups": number, "groups": F.lit(""), "firsts": numbers,
             "seconds": numbers, "times": numbers}
    return source.mapInArrow(run, source.select("id", *[c.alias(name) for name, c in empty.items()]).schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(first, second, n, best)``: how often two ids are linked, and whether no other first id is linked to the second more often."""
    links = aligned.select(F.inline(F.arrays_zip("firsts", "seconds", "times")))
    counts = links.groupBy(F.col("firsts").alias("first"), F.col("seconds").alias("second")).agg(F.sum("times").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("second")))


def weigh_links(aligned: DataFrame, counts: DataFrame, key: str, common: int = COMMON_LINKS) -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum`` to rows with a unique ``key``: links, those that are best, and the sum of their counts.

    The ``common`` most frequent links reach every task, so links that most
    texts have aren't moved. The rest are joined.
    """
    top = counts.orderBy(F.col("n").desc(), "first", "second").limit(common).toArrow()
    first, second, n, best = (top.column(c).to_numpy() for c in ("first", "second", "n", "best"))
    ids = first.astype(np.int64) << 32 | second
    order = np.argsort(ids)
    shared = aligned.sparkSession.sparkContext.broadcast((ids[order], n[order], best[order]))
    others = [c for c in aligned.columns if c not in ("firsts", "seconds", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n, best = shared.value
        for batch in batches:
            lists = [batch.column(name) for name in ("firsts", "seconds", "times")]
            first, second, times = (c.flatten().to_numpy().astype(np.int64) for c in lists)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists[0].offsets.to_numpy()))
            link = first << 32 | second
            at = np.minimum(np.searchsorted(ids, link), max(len(ids) - 1, 0))
            known = ids[at] == link if len(ids) else np.zeros(len(link), bool)

            def total(values: np.ndarray) -> pa.Array:
                sums = np.zeros(batch.num_rows, np.int64)
                np.add.at(sums, row[known], values[known])
                return pa.array(sums)

            counted = [total(times), total(times * best[at]), total(times * n[at])] if len(ids) else [total(times)] * 3
            ends = np.r_[0, np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[~known].astype(np.int32))) for v in (first, second, times)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *counted, *rest],
                [*others, "n_links", "n_best", "count_sum", "firsts", "seconds", "times"])

    number = F.lit(0).cast("long")
    sums = ["n_links", "n_best", "count_sum"]
    schema = aligned.select(*others, *[number.alias(c) for c in sums], "firsts", "seconds", "times").schema
    found = aligned.mapInArrow(run, schema)
    rare = found.where("size(firsts) > 0").select(key, F.inline(F.arrays_zip("firsts", "seconds", "times"))).join(
        counts.select(F.col("first").alias("firsts"), F.col("second").alias("seconds"), "n", "best"), ["firsts", "seconds"])
    rare = rare.groupBy(key).agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best").cast("int")).alias("n_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return found.select(*others, *sums).unionByName(rare, allowMissingColumns=True).groupBy(key).agg(
        *[F.max(c).alias(c) for c in others if c != key], *[F.sum(c).alias(c) for c in sums])


def aligned_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level and a word-piece vocabulary, by default those of ``TOKENIZER_DIR``, and how they link."""
    folder = "" if rank_file and model_file else os.environ["TOKENIZER_DIR"]
    rank_file = rank_file or os.path.join(folder, "byte_bpe_50k.tiktoken")
    model_file = model_file or os.path.join(folder, "piece_bpe_32k.model")
    path = fresh_folder(spark, "aligned-tokens")
    found = align(read_table(spark, tables_dir, "documents"), lambda: byte_pairs(rank_file), lambda: word_pieces(model_file))
    sha = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found.select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"),
                 F.col("n_second").alias("n_b"), "n_groups", sha.alias("groups_sha256"), "firsts", "seconds", "times",
                 ).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    link_counts(texts).write.parquet(f"{path}/counts")
    return weigh_links(texts, spark.read.parquet(f"{path}/counts"), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
