"""Packs conversations for training so that shared beginnings appear once.

Conversations that start with the same turns form a prefix tree. A pack holds
part of the tree, depth first: each turn's tokens once, with their positions in
the conversation and the intervals of earlier turns that they may attend to.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut

PACK_TOKENS = 16_384
OPEN, SAYS, CLOSE = "### ", ": ", "</turn>\n"
LEARNT_ROLE = "assistant"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTROL = re.compile(r"\\|### |</turn>")
_ROLE_CONTROL = re.compile(r"\\|### |</turn>|: ")
_TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    """Puts a backslash before backslashes and the template's own marks."""
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening, text and end as they stand in the formatted conversation."""
    return OPEN + escape(role, _ROLE_CONTROL) + SAYS, escape(text), CLOSE


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@functools.lru_cache(maxsize=1)
def tokenizer(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def gather(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns, path)``: one row per conversation, its turns in order.

    Null roles and texts count as empty. Turns with equal numbers follow each
    other by role and text; repeated rows stay. ``path`` has one hash per turn,
    so equal beginnings of conversations have equal beginnings of ``path``.
    """
    empty = F.lit("")
    said = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).withColumn(
        "path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))


PACK_SCHEMA = """tokens array<int>, positions array<int>, learnt array<boolean>,
    segments array<struct<start:int,end:int,parent:int>>, attends array<array<struct<start:int,end:int>>>,
    paths array<struct<path:array<bigint>,last:int>>"""


class _Pack:
    """A growing part of the prefix tree; ``open`` lists the segments of the latest conversation."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.learnt = [], [], []
        self.segments, self.attends, self.paths, self.open = [], [], [], []

    def add(self, path: list[int], turns: list[dict], before: list[int], encode) -> None:
        shared = 0
        while shared < min(len(path), len(before)) and path[shared] == before[shared]:
            shared += 1
        del self.open[shared:]
        for turn in turns[shared:]:
            start, parent = len(self.tokens), self.open[-1] if self.open else -1
            position = self.positions[self.segments[parent]["end"] - 1] + 1 if self.open else 0
            for k, part in enumerate(format_turn(turn["role"], turn["text"])):
                ids = encode(part)
                self.tokens += ids
                self.learnt += [k == 1 and turn["role"] == LEARNT_ROLE] * len(ids)
            self.positions += range(position, position + len(self.tokens) - start)
            above = self._up_to(parent)
            self.open.append(len(self.segments))
            self.segments.append({"start": start, "end": len(self.tokens), "parent": parent})
            self.attends.append(above)
        self.paths.append({"path": path, "last": self.open[-1]})

    def _up_to(self, segment: int) -> list[dict]:
        """Intervals of a segment and all turns before it; those that touch are one."""
        if segment < 0:
            return []
        above, last = self.attends[segment], {k: self.segments[segment][k] for k in ("start", "end")}
        if above and above[-1]["end"] == last["start"]:
            return [*above[:-1], {"start": above[-1]["start"], "end": last["end"]}]
        return [*above, last]

    def row(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "open"}


def pack(conversations: DataFrame, rank_file: str, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of the distinct conversations of ``gather``, in the columns of ``PACK_SCHEMA``.

    ``segments`` bound each turn's tokens and name the turn before it; tokens attend to
    earlier ones of their segment and to the intervals in ``attends``. ``learnt`` marks
    the texts to learn from, and ``paths`` the last segment of each conversation. A pack
    ends with the conversation that fills it, and the next one repeats what it needs,
    so a beginning shared by any number of conversations spreads over many tasks.
    """
    distinct = conversations.groupBy("path").agg(F.first("turns").alias("turns"))
    # Order by path is the depth-first order of the tree.
    walk = distinct.repartitionByRange("path").sortWithinPartitions("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, now, before = tokenizer(rank_file).encode_ordinary, _Pack(), []
        for batch in batches:
            for path, turns in zip(batch.column("path"), batch.column("turns")):
                now.add(path.as_py(), turns.as_py(), before, encode)
                before = path.as_py()
                if len(now.tokens) >= pack_tokens:
                    yield pa.RecordBatch.from_pylist([now.row()], schema)
                    now, before = _Pack(), []
        if now.paths:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    span = [("start", pa.int32()), ("end", pa.int32())]
    schema = pa.schema([
        ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("learnt", pa.list_(pa.bool_())),
        ("segments", pa.list_(pa.struct([*span, ("parent", pa.int32())]))),
        ("attends", pa.list_(pa.list_(pa.struct(span)))),
        ("paths", pa.list_(pa.struct([("path", pa.list_(pa.int64())), ("last", pa.int32())])))])
    return walk.mapInArrow(run, PACK_SCHEMA)


def unpack(packs: DataFrame, rank_file: str) -> DataFrame:
    """``(path, formatted, learnt)``: each packed conversation read back through its attention intervals.

    ``learnt`` joins the texts under the loss mask, without escapes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(rank_file).decode
        for batch in batches:
            for held in batch.to_pylist():
                out = {"path": [], "formatted": [], "learnt": []}
                for leaf in held["paths"]:
                    last = held["segments"][leaf["last"]]
                    seen = [*held["attends"][leaf["last"]], last]
                    ids = [t for s in seen for t in held["tokens"][s["start"]:s["end"]]]
                    mask = [m for s in seen for m in held["learnt"][s["start"]:s["end"]]]
                    # Texts are decoded one by one, as escapes end with their text; the template stands between them.
                    said = [decode([t for t, _ in run]) for learnt, run in groupby(zip(ids, mask), itemgetter(1)) if learnt]
                    out["path"].append(leaf["path"])
                    out["formatted"].append(decode(ids))
                    out["learnt"].append("".join(map(unescape, said)))
                yield pa.RecordBatch.from_arrays([pa.array(out["path"], pa.list_(pa.int64())),
                                                  pa.array(out["formatted"], pa.string()),
                                                  pa.array(out["learnt"], pa.string())], list(out))

    return packs.mapInArrow(run, "path array<bigint>, formatted string, learnt string")


def packed_digests(rows: DataFrame, rank_file: str | None = None) -> DataFrame:
    """What each conversation of ``rows(conv_id, turn, role, text)`` amounts to, read back from its pack.

    Conversations of equal turns are packed once and share their row's figures.
    """
    rank_file = rank_file or default_rank_file()
    conversations = cut(gather(rows))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse_turns(t.as_py()) for t in batch.column("formatted")]
            yield pa.RecordBatch.from_arrays([
                batch.column("path"), pa.array(map(len, turns), pa.int64()),
                pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], pa.string()),
                batch.column("learnt"), pa.array([len(t.as_py()) for t in batch.column("formatted")], pa.int64()),
            ], ["path", "n_turns", "turns", "learnt", "formatted_chars"])

    read = unpack(pack(conversations, rank_file), rank_file).mapInArrow(
        digest, "path array<bigint>, n_turns long, turns string, learnt string, formatted_chars long")
    return conversations.select("conv_id", "path").join(read.select(
        "path", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars"), "path").drop("path")
