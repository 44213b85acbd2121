"""Counts the tokens that texts take under a unigram tokenizer.

The words of a batch are walked as a trie: in sorted order, each word keeps the
best scores of the prefix it shares with the word before, so a prefix shared by
many words is scored once. A word's count is then kept for all its repeats.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

WORD_START = "▁"
CACHED_WORDS = 300_000
UNKNOWN = -20.0  # log score of each byte that stands in for a character without a piece


def read_pieces(model_file: str) -> dict[str, float]:
    """Log score of each piece of a SentencePiece vocabulary.

    Its pieces are in order of merging, most frequent first, so a piece of rank r
    gets the score -log(r + 2), by Zipf's law. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return {model.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(plain)}


class TrieCounter:
    """Tokens in the best-scoring split of each word; of equal scores, the one with the longest last piece."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)

    def count(self, words: list[str]) -> dict[str, int]:
        counts = {}
        before, scores, tokens = "", [0.0], [0]
        for word in sorted(set(words)):
            marked = WORD_START + word
            shared = len(os.path.commonprefix([before, marked]))
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best, number = scores[end - 1] + UNKNOWN * size, tokens[end - 1] + size
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    score = self.pieces.get(marked[start:end])
                    if score is not None and scores[start] + score >= best:
                        best, number = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(number)
            counts[word] = tokens[-1]
            before = marked
        return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for each row of ``docs``; 0 for null texts.

    Words are runs without white space, each with the mark of a word start. White
    space itself takes no tokens.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = TrieCounter(shared.value), {}
        for batch in batches:
            texts = [(t.as_py() or "").split() for t in batch.column(1)]
            if len(known) > CACHED_WORDS:
                known = {}
            known.update(counter.count([w for words in texts for w in words if w not in known]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())],
                ["id", "n_words", "n_tokens"])

    number = F.lit(0).cast("long")
    return source.mapInArrow(run, source.select("id", number.alias("n_words"), number.alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's words and tokens under the vocabulary file, by default that of ``TOKENIZER_DIR``."""
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, tables_dir, "documents"), pieces).withColumnRenamed("id", "doc_id")
