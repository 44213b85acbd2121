"""Repairs conversations at the least cost: speakers in order, no blank, repeated or cut-off turns.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Rows are kept, given another role or deleted, and
missing turns are inserted. Only a row's role and fault matter for that, so each
conversation becomes a string of symbols, and equal strings are repaired once.

Strings of a task are compressed together by repeatedly naming a frequent pair of
neighbours (Re-Pair). Every symbol has a table of the cheapest edits from each
state of the conversation to each other; a pair's table is the min-plus product of
its parts', so stretches that conversations share are worked out once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping costs nothing
WHITE = " \t\n\v\f\r"
RESULTS_AT_ONCE = 10_000
FIRST_NAME = 0xE000  # code point that names the first pair; above it no string has its own symbols

# States: nothing yet, after a system, user or assistant turn. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn due next

Rope = str | tuple  # text in parts that are only joined where needed
Table = dict[tuple[int, int], tuple[int, Rope]]  # cost and edits from state to state


def flat(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            parts.append(at)
        else:
            todo += (at[1], at[0])
    return "".join(parts)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Whether the new edits cost less, or as much and come first as text."""
    return old is None or new[0] < old[0] or new[0] == old[0] and flat(new[1]) < flat(old[1])


def _then(first: Table, second: Table) -> Table:
    """Cheapest edits through both tables.

    Equally dear edits of the same rows from and to the same states never continue
    each other, so the least whole text has the least parts.
    """
    joined: Table = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                more, later = second[b, c]
                new = cost + more, (edits, later)
                if _better(new, joined.get((a, c))):
                    joined[a, c] = new
    return joined


def _insertions() -> Table:
    table: Table = {}
    for start in range(4):
        state, count = start, 0
        while (start, state) not in table:
            table[start, state] = count * INSERT, "I" * count
            state, count = _AFTER[state], count + 1
    return table


def _edits(symbol: str) -> Table:
    """Edits of one row after any insertions. A symbol is a role's initial, a capital for a cut-off text, or ``x``."""
    table: Table = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        options = [(s, due, REROLE, "R") for s, due in _AFTER.items()]
        options += [(s, due, 0, "K") for s, due in _AFTER.items() if "??ua"[due] == symbol.lower()]
        options += [(START, SYSTEM, 0, "K")] if symbol.lower() == "s" else []
        for a, b, cost, edit in options:
            if _better((cost + extra, edit), table.get((a, b))):
                table[a, b] = cost + extra, edit
    return _then(_insertions(), table)


def compress(strings: list[str]) -> tuple[list[str], dict[str, str]]:
    """The strings with frequent pairs of symbols named by one, and the pair behind each name, in order of naming."""
    text, names = "\n".join(strings), {}
    while True:
        pairs = [(p, n) for p, n in Counter(map("".join, zip(text, text[1:]))).most_common() if n > 1 and "\n" not in p]
        taken: set[str] = set()
        for pair, n in pairs:
            if 2 * n < pairs[0][1]:
                break
            if not taken & set(pair):  # counts of pairs that share a symbol with a named one are outdated
                taken |= set(pair)
                name = chr(FIRST_NAME + len(names))
                names[name] = pair
                text = text.replace(pair, name)
        if not taken:
            return text.split("\n"), names


def _script(symbols: str, audit: str) -> str:
    """The edits with their outcome: ``u`` and ``a`` insert a turn, ``U`` and ``A`` set a row's role, ``K`` and ``D`` stay."""
    state, rows, script = START, iter(symbols), []
    for edit in audit:
        due = _AFTER[state]
        row = "" if edit == "I" else next(rows).lower()
        if edit == "D":
            script.append(edit)
            continue
        script.append({"I": "??ua"[due], "R": "??UA"[due], "K": edit}[edit])
        state = SYSTEM if edit == "K" and row == "s" else due
    return "".join(script)


def cheapest_edits(strings: list[str]) -> list[tuple[int, str, str]]:
    """Cost, edits and script for each string of symbols; of equally cheap edits the first in ASCII order.

    Edits are ``K`` keep, ``R`` give another role, ``D`` delete and ``I`` insert.
    """
    packed, names = compress(strings)
    tables = {s: _edits(s) for s in set("".join(strings))}
    for name, pair in names.items():
        tables[name] = _then(tables[pair[0]], tables[pair[1]])
    found = []
    for symbols, string in zip(strings, packed):
        table = reduce(_then, [*map(tables.__getitem__, string), _insertions()])
        ends = [table[START, end] for end in (START, ASSISTANT) if (START, end) in table]
        cost, audit = min((cost, flat(edits)) for cost, edits in ends)
        found.append((cost, audit, _script(symbols, audit)))
    return found


def _repair_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strings = batch.column(0).to_pylist()
        columns = zip(*cheapest_edits(strings)) if strings else ([], [], [])
        types = pa.int64(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)],
                                         ["symbols", "cost", "audit", "script"])


def join_in_order(rows: DataFrame, value: str, join: Callable[[Iterable[str]], str], *order: str) -> DataFrame:
    """``(conv_id, value)``: what ``join`` makes of each conversation's values in order.

    Rows of a conversation are sorted within one task, which may spill, and pass
    through ``join`` one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(values, pa.string())], ["conv_id", value])

        ids, values, kind = [], [], None
        def pairs() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        for conv_id, group in groupby(pairs(), itemgetter(0)):
            ids.append(conv_id)
            values.append(join(v for _, v in group))
            if len(ids) == RESULTS_AT_ONCE:
                yield result()
                ids, values = [], []
        if ids:
            yield result()

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", value)
    return ordered.mapInArrow(run, ordered.schema)


def digest_of_lines(lines: Iterable[str]) -> str:
    """SHA-256 of the lines joined by newlines, without joining them in memory."""
    digest = hashlib.sha256()
    for number, line in enumerate(lines):
        digest.update(("\n" * (number > 0) + line).encode())
    return digest.hexdigest()


def marked_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, place, turn, role, text, fault)``: rows numbered within their conversation, with their first fault.

    Rows go by turn, null turns first, then by role and text. Null roles and texts
    count as empty. Faults are ``blank``, ``duplicate`` (role and text occurred
    before) and ``truncated`` (no sentence end); sound rows have null.
    """
    whole = Window.partitionBy("conv_id")
    turns = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "place", F.row_number().over(whole.orderBy(F.col("turn").asc_nulls_first(), "role", "text")).cast("long"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    return turns.withColumn("copy", copy).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """``(conv_id, cost, audit, script)`` for each conversation of marked turns; equal strings of symbols are repaired once."""
    role = F.left("role", F.lit(1))
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(role)).otherwise(role)
    strings = join_in_order(turns.select("conv_id", "place", symbol.alias("symbols")), "symbols", "".join, "place")
    plans = strings.select("symbols").distinct().mapInArrow(
        _repair_strings, "symbols string, cost long, audit string, script string")
    return strings.join(plans, "symbols").select("conv_id", "cost", "audit", "script")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, part, role, text)``: the repaired conversations, in order of place and part."""
    steps = plans.select(F.col("conv_id").alias("id"), F.posexplode(
        F.regexp_extract_all("script", F.lit("[ua]*[KDUA]|[ua]+$"), F.lit(0))).alias("at", "step"))
    rows = steps.join(turns, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") + 1 == F.col("place")), "left")
    edit, new = F.col("edit"), F.col("edit").isin("u", "a")
    role = F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
    return (rows.select("id", "at", "role", "text", F.posexplode(F.split("step", "")).alias("part", "edit"))
            .where(edit.isin("u", "a", "U", "A", "K"))
            .select(F.col("id").alias("conv_id"), (F.col("at") + 1).cast("long").alias("place"), "part", role.alias("role"),
                    F.when(new, "").otherwise(F.col("text")).alias("text")))


def fault_counts(turns: DataFrame) -> DataFrame:
    """Missing turn numbers, faults of each kind and pairs of speakers out of order, for each conversation."""
    initials = F.concat(F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("place")), F.left("role", F.lit(1)))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.withColumn("pair", initials).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.coalesce("pair", F.lit("su")).isin("su", "ua", "au")).alias("illegal"))
