"""Conversation repair against a shortest-path search. All conversations are made up for these tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from epiframe.llm import conversation_repair as repair

ROLE = {"u": "user", "a": "assistant"}


def search(rows):
    """Faults, least cost, edits and repaired (role, text) of rows in order."""
    seen, turns = set(), []
    for role, text in rows:
        said = text.strip(repair.WHITE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return [t[2] for t in turns], cost, audit, list(out)
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, due, (*out, (ROLE[due], ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, due, (*out, (ROLE[due], text))))
                if role[:1] == due or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n", "Well.", "Well.", "And then", "Why? ", "Żółć!", "no end", "x" * 300 + "."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    found = [(conv, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {i}.", i)
             for conv in [*range(60), None] for i in range(rng.randrange(1, 9))]
    return found + found[::9]


def test_repairs_equal_a_search(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long")
    turns = repair.marked_turns(df)
    plans = repair.repair_plans(turns)
    found = {r.conv_id: (r.cost, r.audit) for r in plans.collect()}
    faults, lines = defaultdict(list), defaultdict(list)
    for r in turns.orderBy("conv_id", "place").collect():
        faults[r.conv_id].append(r.fault)
    for r in repair.repaired_turns(turns, plans).orderBy("place", "part").collect():
        lines[r.conv_id].append((r.role, r.text))
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        want_faults, cost, audit, out = search([t[2:] for t in sorted(turns)])
        assert (faults[conv], *found[conv], lines[conv]) == (want_faults, cost, audit, out)


def test_long_and_shared_strings():
    strings = ["ua" * 3000, "ua" * 3000 + "x", "s" + "ua" * 50, "u" * 40, "x", "o", "Aau", "s"]
    edits = repair.cheapest_edits(strings)
    assert [e[:2] for e in edits[:3]] == [(0, "K" * 6000), (2, "K" * 6000 + "D"), (0, "K" * 101)]
    assert edits[3][:2] == (20, "KR" * 20) and edits[4][:2] == (2, "D") and edits[7][:2] == (2, "D")
    packed, names = repair.compress(strings)
    assert sum(map(len, packed)) < 60

    def spell(text):
        return "".join(spell(names[c]) if c in names else c for c in text)

    assert [spell(p) for p in packed] == strings


def test_digests_and_empty_tables(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long").where("text is not null")
    got = {r.conv_id: r.text for r in repair.join_in_order(df, "text", repair.digest_of_lines, "place", "text").collect()}
    for conv in got:
        lines = sorted((p, t) for c, _, _, t, p in rows if c == conv and t is not None)
        assert got[conv] == hashlib.sha256("\n".join(t for _, t in lines).encode()).hexdigest()
    none = repair.marked_turns(df.where("false"))
    assert repair.repair_plans(none).count() == repair.fault_counts(none).count() == 0
