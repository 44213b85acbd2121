"""Token alignment against plain sets of offsets, on texts made up for the test."""

import os
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from epiframe.llm import token_alignment as ta

TEXTS = [None, "", " ", "Hello there, Alignment!", "Żółć à la carte  with   gaps\n\n and\ttabs", "<|endoftext|> <s> </s>", "▁ mark", "日本語のテキスト",
         "x" * 2000, "1234567890" * 40, "Hello there, Alignment!", "def f(x):\n    return x + 1\n", "á ë ﬁ ①", "\n\n   \n y"]


def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return lambda: ta.byte_pairs(f"{folder}/byte_bpe_50k.tiktoken"), lambda: ta.word_pieces(f"{folder}/piece_bpe_32k.model")


def test_common_ends_of_random_lists():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (list(accumulate(rng.choice([1, 1, 1, 2, 3]) for _ in range(rng.randrange(60)))) for _ in range(2))
        b = a[:20] + [v + (a[19] if len(a) > 19 else 0) for v in b] if rng.random() < 0.5 and len(a) > 19 else b
        both = sorted(set(a) & set(b))
        assert ta.common_ends(a, b) == ([a.index(v) for v in both], [b.index(v) for v in both])


def test_words_are_encoded_as_in_whole_texts():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [" " + t for t in TEXTS if t]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    assert ta.byte_pairs(f"{folder}/byte_bpe_50k.tiktoken")[0](texts) == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    assert ta.word_pieces(f"{folder}/piece_bpe_32k.model")[0](texts) == [pieces.encode(t[1:]) for t in texts]


def test_groups_and_counts(spark):
    first, second = vocabularies()
    docs = spark.createDataFrame([(i if i != 4 else None, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(1)
    aligned = ta.align(docs, first, second).withColumn("row", F.monotonically_increasing_id()).cache()
    (encode_a, bytes_a), (encode_b, bytes_b) = first(), second()
    links, want = Counter(), {}
    for text in filter(None, TEXTS):
        a, b = encode_a([" " + text])[0], encode_b([" " + text])[0]
        whole = (" " + text).encode()
        if b"".join(bytes_a[t] for t in a) == b"".join(bytes_b[t] for t in b) == whole:
            ends_a, ends_b = (dict(zip(accumulate(len(p[t]) for t in ids), ids)) for p, ids in ((bytes_a, a), (bytes_b, b)))
            want[text] = a, b, [(ends_a[e], ends_b[e]) for e in sorted(set(ends_a) & set(ends_b))]
    for text in TEXTS:
        links.update(want[text][2] if text in want else [])
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    assert len(want) > 8 and "▁ mark" not in want

    groups = {r.id: r for r in aligned.collect()}
    counts = ta.link_counts(aligned)
    assert {(r.first, r.second): (r.n, r.best) for r in counts.collect()} == {k: (n, n == best[k[1]]) for k, n in links.items()}
    for common in (0, 5, 10 ** 6):
        found = {r.id: r for r in ta.weigh_links(aligned, counts, "row", common).collect()}
        for i, text in enumerate(TEXTS):
            a, b, linked = want.get(text, ([], [], []))
            r = found[i if i != 4 else None]
            assert (r.n_first, r.n_second, r.n_groups) == (len(a), len(b), len(linked))
            assert (r.n_links, r.n_best, r.count_sum) == (
                len(linked), sum(links[k] == best[k[1]] for k in linked), sum(links[k] for k in linked))
            sides = [g.split("|") for g in groups[r.id].groups.split(";") if g]
            assert [[int(t) for side in sides for t in side[k].split(",")] for k in (0, 1)] == [a, b]
    assert ta.align(docs.where("false"), first, second).count() == 0
