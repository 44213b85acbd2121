"""Links between similar texts against a comparison of all pairs, on texts made up for the test."""

import random
import re

from epiframe.llm.similar_texts import similar_texts


def family(rng, size, copies, most):
    """A text and copies of it with some words changed, more of them the later the copy."""
    base = [f"w{rng.randrange(900)}" for _ in range(size)]
    for copy in range(copies):
        words = list(base)
        for _ in range(rng.randrange(copy * most // copies + 1)):
            words[rng.randrange(size)] = f"n{rng.randrange(10 ** 6)}"
        yield " ".join(words[:size - rng.randrange(3)])


def test_components_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, None, "", " \n", "One", "one", "two words", "a b c d", "A b\tc d ", "żółć Ż a b c d e f", "x" * 3000]
    texts += [*family(rng, 120, 70, 9), *family(rng, 40, 30, 4), *family(rng, 9, 12, 2), *family(rng, 6, 6, 1)]
    line = "this line stands in every one of these texts and is long enough for some shingles "
    texts += [line + t for t in family(rng, 60, 25, 60)] + texts[20:24]
    rows = [(None if i % 31 == 30 else i, t, 1, "k") for i, t in enumerate(texts)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    named = {g: min((i for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((rows[i][0], len(sets[i]), named[g] if sets[i] else rows[i][0]) for i, g in enumerate(group)), key=str)

    # Extra columns carry names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, mark string")
    assert sorted(map(tuple, similar_texts(docs).collect()), key=str) == want
    assert len(set(group)) < len(texts) - 60
    assert similar_texts(docs.where("false")).count() == 0
