"""Finds insults with a subsequence string kernel and a linear support vector machine.

The kernel counts the character subsequences that two strings share and gives
less weight to stretched ones, so an insult still scores with characters put
in between or another ending. Nyström landmarks turn it into a few features per
word. They are short character runs typical of toxic texts, and whole words where
clean texts use the same runs. The machine learns from labelled texts which words
make a text toxic: only its most toxic word has to.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table

TRAINING_TEXTS = 1000  # of each label, for the machine; landmarks come from all labelled texts
RUN = 5  # characters in a run
LONGEST = 16  # characters in a word landmark
KEPT_WORDS = 2  # of each toxic text, its most typical ones, keep their landmarks
DECAY = 0.4  # per character of a match's span
WIDTH = 24  # characters of a word scored at once; longer ones in overlapping pieces
CACHED_WORDS = 800_000
COUNTED_STRINGS = 300_000  # counted in a task before they are passed on
SMALL = 1_000_000  # ids that may be broadcast
TEXTS_AT_ONCE = 256
STRINGS_AT_ONCE = 4096
THRESHOLD = 0.3
CHANCE = 1e-6  # of a run without meaning among the landmarks
WORD_CHANCE = 1e-4  # the same for a word; far fewer words than runs are frequent
RUN_CLEAN_SHARE, WORD_CLEAN_SHARE = 0.02, 0.03  # of clean texts with a landmark, for each share of toxic ones

_EDGES = ".,;:!?\"'()[]{}<>|*#&%$^-_…«»"
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words without outer punctuation; letters set apart by blanks also count as one word."""
    text = text.lower()
    words = {w.strip(_EDGES) for w in text.split()}
    words.update(run.replace(" ", "") for run in _SPACED.findall(text))
    words.discard("")
    return words


def _pieces(word: str) -> list[str]:
    marked = "^" + word
    if len(marked) <= WIDTH:
        return [marked]
    return [marked[i:i + WIDTH] for i in range(0, len(marked) - WIDTH // 2, WIDTH // 2)]


def _pieces_with(landmarks: list[str], word: str) -> list[str]:
    """The pieces of a word that hold its landmarks, or most of one that no piece holds in full."""
    pieces, marked = _pieces(word), "^" + word
    if len(pieces) == 1:
        return pieces
    return sorted({pieces[min(marked.index(m) // (WIDTH // 2), len(pieces) - 1)] for m in landmarks if m in marked})


def _codes(strings: list[str], width: int) -> np.ndarray:
    return np.array(strings, f"<U{width}").view(np.uint32).reshape(len(strings), width)


def _letters(codes: np.ndarray) -> np.ndarray:
    """Set of each string's characters, as bits."""
    bits = np.where(codes > 0, np.uint64(1) << ((codes * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint64),
                    np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def _pair_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel of each row pair of character codes, over subsequences one shorter than ``b``; padding is 0 in ``a``."""
    n, runs = a.shape[0], b.shape[1]
    match = runs - 1
    # tail[k][j]: weight of matches of k characters that end before the present one in a and within the first j of b.
    tail = [[np.ones(n, np.float32)] * (runs + 1)] + [
        [np.zeros(n, np.float32) for _ in range(runs + 1)] for _ in range(match - 1)]
    total = np.zeros(n, np.float32)
    for i in range(a.shape[1]):
        same = [(a[:, i] == b[:, j]).astype(np.float32) * np.float32(DECAY ** 2) for j in range(runs)]
        for j in range(match - 1, runs):
            total += same[j] * tail[match - 1][j]
        for k in range(match - 1, 0, -1):
            here = np.zeros(n, np.float32)
            for j in range(k, runs + 1):
                here = here * np.float32(DECAY) + same[j - 1] * tail[k - 1][j - 1]
                tail[k][j] = tail[k][j] * np.float32(DECAY) + here
    return total


def kernel(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """Subsequence kernel of every string with every landmark.

    Subsequences have all characters of the landmark but one, so a longer landmark asks for a closer match.
    """
    out = np.zeros((len(strings), len(landmarks)), np.float32)
    order = np.argsort([len(s) for s in strings], kind="stable")
    for at in range(0, len(order), STRINGS_AT_ONCE):
        rows = order[at:at + STRINGS_AT_ONCE]
        codes = _codes([strings[r] for r in rows], max(len(strings[rows[-1]]), 1))
        letters, sizes = _letters(codes)[:, None], np.count_nonzero(codes, axis=1)[:, None]
        for size in sorted(set(map(len, landmarks))):
            columns = np.array([c for c, mark in enumerate(landmarks) if len(mark) == size])
            marks = _codes([landmarks[c] for c in columns], size)
            # The kernel is 0 for a string that lacks two kinds of a landmark's characters, or is too short.
            i, j = np.nonzero((np.bitwise_count(_letters(marks) & ~letters) <= 1) & (sizes >= size - 1))
            out[rows[i], columns[j]] = _pair_kernel(codes[i], marks[j])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    offset: float

    def word_scores(self, words: list[str]) -> list[float]:
        """Distance of each word from the border between clean (negative) and toxic ones."""
        pieces = [_pieces(w) for w in words]
        flat = kernel([p for group in pieces for p in group], self.landmarks) @ self.weights + self.offset
        if len(flat) == len(words):  # no word has several pieces
            return flat.tolist()
        ends = np.cumsum([len(g) for g in pieces])
        return np.maximum.reduceat(flat, ends - [len(g) for g in pieces]).tolist()


def probability(distance: float) -> float:
    return 1 / (1 + math.exp(-4 * max(-8.0, min(8.0, distance))))


def _runs(words: set[str]) -> set[str]:
    return {m[i:i + RUN] for w in words for m in ["^" + w] for i in range(len(m) - RUN + 1)}


def _bounds(n_toxic: int, n_clean: int, chance: float, clean_share: float) -> tuple[float, float]:
    """Least number of toxic texts that a typical string is in, and the most clean texts for each of them.

    More toxic texts have it than chance puts there, and its share of the clean texts is
    at most ``clean_share`` of that of the toxic ones. No share of all toxic texts is
    asked for, so insults of a language with few labelled texts count too.
    """
    share = max(0.01, min(0.99, n_toxic / max(1, n_toxic + n_clean)))
    return max(math.log(chance) / math.log(share), 2), clean_share * max(1, n_clean) / max(1, n_toxic)


def _typical(toxic: Counter, clean: Counter, least: float, most_clean: float) -> list[str]:
    """Strings within the bounds. The most frequent come first, where a clean text outweighs 20 toxic ones."""
    return sorted((s for s, n in toxic.items() if n >= least and clean[s] <= most_clean * n),
                  key=lambda s: (20 * clean[s] - toxic[s], s))


def _may_be_landmark(word: str) -> bool:
    return RUN <= len(word) < LONGEST


def _pick(typical_runs: Iterable[str], typical_words: Iterable[str]) -> list[str]:
    """Character runs, then whole words, that toxic texts have and clean ones hardly do.

    Runs that continue a chosen one are left out, and so are words that hold one.
    """
    chosen: list[str] = []
    parts: set[str] = set()
    for run in typical_runs:
        if not {run[1:], run[:-1]} & parts:
            chosen.append(run)
            parts |= {run[1:], run[:-1]}
    words = ("^" + w for w in typical_words if _may_be_landmark(w))
    return chosen + [w for w in words if not any(m in w for m in chosen)]


def _landmarks_in(word: str, ranks: dict[str, int]) -> list[int]:
    marked = "^" + word
    starts = {marked[:n] for n in range(RUN + 1, min(len(marked), LONGEST) + 1)}
    return sorted(ranks[s] for s in _runs({word}) | starts if s in ranks)


def _strongest(words: set[str], ranks: dict[str, int]) -> list[int]:
    """The ranked landmarks of the ``KEPT_WORDS`` words that have the first ones."""
    return [rank for found in sorted(filter(None, (_landmarks_in(w, ranks) for w in words)))[:KEPT_WORDS] for rank in found]


def _needed(landmarks: list[str], first: Iterable[int]) -> list[str]:
    """Landmarks in the most typical words of some toxic text, whatever their number.

    Copies of a toxic text make all its words look typical. The insults are more so, and stand before them.
    """
    return [landmarks[rank] for rank in sorted(set(first))]


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Landmarks from the word sets of toxic and clean texts."""
    def counts(texts: Iterable[set[str]]) -> Counter:
        return Counter(s for words in texts for s in words)

    sizes = len(toxic), len(clean)
    found = _pick(_typical(counts(map(_runs, toxic)), counts(map(_runs, clean)), *_bounds(*sizes, CHANCE, RUN_CLEAN_SHARE)),
                  _typical(counts(toxic), counts(clean), *_bounds(*sizes, WORD_CHANCE, WORD_CLEAN_SHARE)))
    ranks = {m: rank for rank, m in enumerate(found)}
    return _needed(found, (rank for words in toxic for rank in _strongest(words, ranks)))


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of texts by label, and of those with each run and word, added up within the task."""
    def flush() -> Iterator[pa.RecordBatch]:
        for (label, kind), found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(found), pa.int32()), pa.array([kind] * len(found)), pa.array(list(found), pa.string()),
                 pa.array(list(found.values()), pa.int64())], ["label", "kind", "string", "n"])
        counts.clear()

    counts: defaultdict[tuple[int, str], Counter] = defaultdict(Counter)
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words_of(text.as_py())
            counts[label, "text"][""] += 1
            counts[label, "run"].update(_runs(words))
            counts[label, "word"].update(filter(_may_be_landmark, words))
            if sum(map(len, counts.values())) > COUNTED_STRINGS:
                yield from flush()
    yield from flush()


def landmarks_of(labelled: DataFrame) -> list[str]:
    """Landmarks from all rows of ``(label, text)``, where label 1 is toxic and 0 clean; only counts leave the tasks."""
    counts = labelled.select("label", "text").mapInArrow(_count_strings, "label int, kind string, string string, n long")
    counts = cut(counts.groupBy("kind", "string").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")).where("kind = 'text' or toxic >= 2"))
    sizes = counts.where("kind = 'text'").select("toxic", "clean").first() or (0, 0)

    def typical(kind: str, chance: float, clean_share: float) -> Iterator[str]:
        least, most_clean = _bounds(*sizes, chance, clean_share)
        fits = (F.col("kind") == kind) & (F.col("toxic") >= least) & (F.col("clean") <= F.col("toxic") * most_clean)
        rows = counts.where(fits).orderBy(20 * F.col("clean") - F.col("toxic"), "string").select("string")
        return (r.string for r in rows.toLocalIterator())

    found = _pick(typical("run", CHANCE, RUN_CLEAN_SHARE), typical("word", WORD_CHANCE, WORD_CLEAN_SHARE))
    ranks = {m: rank for rank, m in enumerate(found)}

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = {rank for text in batch.column(0) for rank in _strongest(words_of(text.as_py()), ranks)}
            yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32())], ["rank"])

    used = labelled.where("label = 1").select("text").mapInArrow(first, "rank int").distinct()
    return _needed(found, (r["rank"] for r in used.toLocalIterator()))


def train(toxic: Iterable[set[str]], clean: Iterable[set[str]], landmarks: list[str] | None = None) -> ToxicityModel:
    """Fit on the word sets of toxic and clean texts, which also give the landmarks if none are passed.

    Words of toxic texts that hold a landmark are the toxic examples, unless they
    occur in a clean text and aren't landmarks themselves; all other words of clean
    texts are the clean ones. A landmark that none of these texts has is an example
    itself. Of long words, the pieces with a landmark are toxic, and all pieces of clean
    ones are clean. Without landmarks nothing is toxic.

    With landmarks each text is looked at once, so an iterator keeps no more than the different words in memory.
    """
    if landmarks is None:
        toxic, clean = list(toxic), list(clean)
        landmarks = choose_landmarks(toxic, clean)
    if not landmarks:
        return ToxicityModel([], np.zeros(0, np.float32), -8.0)
    safe: set[str] = set()
    for words in clean:
        safe |= words
    safe -= {m[1:] for m in landmarks if len(m) > RUN}
    # A toxic word counts once for each text that has it, so frequent insults weigh as much as many rare forms.
    seen: Counter = Counter()
    for words in toxic:
        seen.update(w for w in words if any(m in "^" + w for m in landmarks))
    met = list(seen)
    seen = Counter({w: n for w, n in seen.items() if w not in safe})
    seen.update(m.removeprefix("^") for m in landmarks if not any(m in "^" + w for w in met))
    bad = [(p, seen[w]) for w in sorted(seen) for p in _pieces_with(landmarks, w)]
    good = sorted({p for w in safe for p in _pieces(w)})
    to_features = _nystroem(landmarks)
    y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    cost = np.r_[[float(n) for _, n in bad], np.full(len(good), 0.2)]
    w = _support_vector_machine([p for p, _ in bad] + good, landmarks, to_features, y, cost)
    return ToxicityModel(landmarks, (to_features @ w[:-1]).astype(np.float32), float(w[-1]))


def _nystroem(landmarks: list[str]) -> np.ndarray:
    """Turns kernels with the landmarks into features; landmarks of each length have a kernel of their own."""
    sizes = np.array([len(m) for m in landmarks])
    among = kernel(landmarks, landmarks).astype(float)
    scale = 1 / np.sqrt(np.diag(among))
    # All words share one norm, that of a typical landmark of the length.
    norm = np.array([np.median(scale[sizes == size]) for size in sizes])
    alike = np.where(sizes[:, None] == sizes, among * scale[:, None] * scale, 0.0)
    values, vectors = np.linalg.eigh(alike + 1e-3 * np.eye(len(landmarks)))
    return (norm * scale)[:, None] * (vectors * values ** -0.5) @ vectors.T


def _support_vector_machine(pieces: list[str], landmarks: list[str], to_features: np.ndarray, y: np.ndarray, cost: np.ndarray,
                            ridge: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the offset.

    Of the kernels only those above 0 are kept, few for each piece. The equations of
    a step are added up over blocks of pieces.
    """
    blocks = []
    for at in range(0, len(pieces), STRINGS_AT_ONCE):
        found = kernel(pieces[at:at + STRINGS_AT_ONCE], landmarks)
        cells = np.flatnonzero(found).astype(np.int32)
        blocks.append((slice(at, at + len(found)), cells, found.ravel()[cells]))
    features = np.zeros((len(landmarks) + 1,) * 2)
    features[:-1, :-1], features[-1, -1] = to_features, 1
    w = np.zeros(len(features))
    for _ in range(30):
        square, target, toward = np.zeros_like(features), np.zeros(len(w)), features @ w
        for rows, cells, values in blocks:
            x = np.zeros((rows.stop - rows.start, len(landmarks)))
            x.ravel()[cells] = values
            x = np.c_[x, np.ones(len(x))]
            active = y[rows] * (x @ toward) < 1
            weighted = x[active] * cost[rows][active, None]
            square += weighted.T @ x[active]
            target += weighted.T @ y[rows][active]
        new = np.linalg.solve(features.T @ square @ features + ridge * np.eye(len(w)), features.T @ target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        limit: int | None = None) -> ToxicityModel:
    """Train on the labelled texts, or those of at most ``limit`` ids of each label, the first by a hash of the id.

    All of them count for the landmarks; the machine learns from ``TRAINING_TEXTS`` of each label.
    Null labels, ids and texts are left out; of texts with the same id the smallest counts.
    The ids are chosen without their texts, so only texts to learn from are moved.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.groupBy("id").agg(F.count("*").alias("rows")).join(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct(), "id")

    def first(ids: DataFrame, n: int) -> DataFrame:
        toxic, clean = (ids.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(n) for label in (1, 0))
        return toxic.unionByName(clean)

    def texts_of(ids: DataFrame, small: bool) -> DataFrame:
        """One text for each id and label; only texts of repeated ids are grouped."""
        found = [texts.join(F.broadcast(part) if small else part, "id").select("label", "id", "text")
                 for part in (ids.where("rows = 1"), ids.where("rows > 1"))]
        return found[0].unionByName(found[1].groupBy("label", "id").agg(F.min("text").alias("text")))

    ids = cut(known if limit is None else first(known, limit))
    landmarks = landmarks_of(texts_of(ids, ids.count() <= SMALL))
    learnt = texts_of(first(ids, TRAINING_TEXTS), True)
    toxic, clean = ((words_of(r.text) for r in learnt.where(F.col("label") == label).select("text").toLocalIterator())
                    for label in (1, 0))
    return train(toxic, clean, landmarks)


class _Scorer:
    """Scores texts and remembers their words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found = [words_of(t.as_py() or "") for t in texts[at:at + TEXTS_AT_ONCE]]
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            new = list({w for words in found for w in words if w not in self.known})
            self.known.update(zip(new, self.model.word_scores(new)))
            scores += [probability(max(map(self.known.__getitem__, words), default=-8.0)) for words in found]
        return pa.array(scores, pa.float64())


_latest: dict[str, _Scorer] = {}


def _scorer(key: str, model: ToxicityModel) -> _Scorer:
    """The scorer of a model, which a worker keeps with its known words for its next tasks."""
    if key not in _latest:
        _latest.clear()
        _latest[key] = _Scorer(model)
    return _latest[key]


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row: 0 to 1, higher for toxic texts. Null and empty texts get the lowest score."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(key, model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), scorer(batch.column(1))], ["id", "score"])

    return source.mapInArrow(run, source.select("id", F.lit(0.0).alias("score")).schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score below the threshold, unchanged and without a shuffle."""
    at, key = docs.columns.index(text_col), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(key, model)
        for batch in batches:
            yield batch.filter(pc.less(scorer(batch.column(at)), threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Rows kept from training, by the remainder of the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def labels_to_learn(labels: DataFrame) -> DataFrame:
    """Labels of the documents that aren't held out."""
    return labels.where(~held_out())


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, labels_to_learn(read_table(spark, tables_dir, "labels")))
    return score(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
