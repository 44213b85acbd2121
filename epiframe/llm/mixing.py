"""Mixes sources to target amounts of text by entropy balancing.

Among all document rates that give each source its target, entropy balancing
takes those closest to leaving the corpus as it is. They follow from one
exponential tilt per source, found by Newton steps on the convex dual. Rates
are then rounded to whole copies.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import cut, read_table

MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
SALTS = 1024


def word_count(text_col: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                  most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target of each source: its weighted share of all sizes, at most ``most`` times its own.

    Sources in code point order, null last, take the weights in turn. What is
    above a source's limit goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), order
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


@dataclass
class _Dual:
    """One source's multiplier, with the interval known to hold the solution."""

    target: float
    scale: float
    value: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    done: bool = False

    def step(self, taken: float, slope: float) -> None:
        """Newton's step from the words taken and their derivative; halves the interval where that leaves it."""
        gap = self.target - taken
        self.done = abs(gap) <= 1e-4 * self.target
        if self.done:
            return
        if gap > 0:
            self.low = self.value
        else:
            self.high = self.value
        new = self.value + gap / slope if slope > 0 else math.inf
        if not self.low < new < self.high or abs(new - self.value) > 8 * (1 + abs(self.value)):
            new = (self.low + self.high) / 2 if math.isfinite(self.low + self.high) else (
                2 * self.value + math.copysign(1, gap))
        self.value = new


def _rate(tilt: Column, size: Column, most: float) -> Column:
    """Expected copies: 1 without a tilt, more or fewer with it, always between 0 and ``most``."""
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -tilt * size))))


def _tilts(duals: dict[str, _Dual]) -> Column:
    values = {key: d.value / d.scale for key, d in duals.items()}
    return F.element_at(F.from_json(F.lit(json.dumps(values)), "map<string,double>"), F.col("source"))


def solve_rates(sizes: DataFrame, targets: dict[str, float], most: float = MOST_COPIES, steps: int = 60) -> DataFrame:
    """``sizes(source, size, n)`` with the ``rate`` that gives each source its target of words.

    Each step is one aggregation over all sizes; the driver keeps one number per source.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"),
                                         F.sum(F.col("size") * F.col("size") * F.col("n")).alias("squares")).collect()
    duals = {}
    for source, words, squares in totals:
        target = targets[source]
        duals[source] = _Dual(target, squares / words if words else 1.0)
        if words == 0 or target >= most * words * (1 - 1e-9):
            duals[source].value, duals[source].done = (1e9 if words else 0.0), True
    for _ in range(steps):
        if all(d.done for d in duals.values()):
            break
        rate = _rate(_tilts(duals), F.col("size"), most)
        taken = sizes.select("source", "size", "n", rate.alias("r")).groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * F.col("r")),
            F.sum(F.col("n") * F.col("size") * F.col("size") * F.col("r") * (1 - F.col("r") / most)))
        for source, words, slope in taken.collect():
            if not duals[source].done:
                duals[source].step(words, slope / duals[source].scale)
    return sizes.withColumn("rate", _rate(_tilts(duals), F.col("size"), most))


def round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for all documents of each size in one source, largest first.

    What rounding adds or leaves out is made up for by the next smaller size, so
    the source ends within about half of its smallest document of its target.
    """
    group = group.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, rate in zip(group["size"].tolist(), group["n"].tolist(), group["rate"].tolist()):
        wish = n * rate + (owed / size if size else 0.0)
        whole = min(max(round(wish), 0), MOST_COPIES * n)
        owed += (n * rate - whole) * size
        copies.append(whole)
    return pd.DataFrame({"source": group["source"], "size": group["size"], "n": group["n"], "copies": copies})


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, keep: list[str] | None = None) -> DataFrame:
    """``(id, size, source_size, target, copies)`` for each row of ``docs``, and ``kept`` with the columns of ``keep``.

    ``size`` counts words, and ``copies`` is 0 to 3. Texts without words keep one
    copy. Documents of equal source and size differ by one copy at most; which of
    them get more follows from a hash of the id, so reruns agree. The driver
    receives one row per source.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), word_count(text_col).alias("size"),
        # A key without null: the source behind a mark, or nothing.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS)).alias("salt"),
        *([F.struct(*keep).alias("kept")] if keep else []))
    narrow = cut(rows.drop("kept"))
    rows = rows if keep else narrow
    sizes = cut(narrow.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = {s: int(t) for s, t in sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    shared = share_targets({s[1:] if s else None: t for s, t in totals.items()}, weights)
    targets = {s: shared[s[1:] if s else None] for s in totals}
    # One group per source holds a row per distinct text length, not per document.
    plan = solve_rates(sizes, targets).groupBy("source").applyInPandas(
        round_copies, "source string, size long, n long, copies long")
    plan = plan.select("source", "size", F.expr("copies div n").alias("base"), F.expr("copies % n").alias("extra"))
    # Ranks within equal sizes, by way of salted parts, so that no task ranks a large group alone.
    parts = narrow.groupBy("source", "size", "salt").agg(F.count("*").alias("here"))
    before = F.coalesce(F.sum("here").over(
        Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("source", "size", "salt", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy("id"))
    ranked = rows.withColumn("place", place).join(parts, ["source", "size", "salt"])
    amounts = F.from_json(F.lit(json.dumps({s: [float(totals[s]), targets[s]] for s in totals})),
                          "map<string,array<double>>")
    of_source = F.element_at(amounts, F.col("source"))
    return ranked.join(plan, ["source", "size"]).select(
        "id", "size", F.get(of_source, F.lit(0)).cast("long").alias("source_size"),
        F.get(of_source, F.lit(1)).alias("target"),
        (F.col("base") + (F.col("before") + F.col("place") <= F.col("extra")).cast("long")).alias("copies"),
        *(["kept"] if keep else []))


def repeat_rows(docs: DataFrame, **columns) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it, with unchanged columns."""
    mixed = mix(docs, keep=docs.columns, **columns)
    return mixed.where("copies > 0").select("kept", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("kept.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")
