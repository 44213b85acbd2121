"""Corpus operators against brute-force versions on small texts made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from epiframe.llm import decontaminate, mixing, repeats, sharding, simhash, sketches, token_counts, toxicity, url_rules

LONG = " ".join(f"word{i} of text" for i in range(90))
# Nulls, empty and blank texts, copies, near copies, a long text and repeated rows.
TEXTS = [None, "", " \n", "One", "one", LONG, LONG, LONG + " end", LONG.replace("word7 ", "WORD7 "), "x" * 1500,
         "intro " + LONG[300:900] + " outro", LONG * 3, "żółć à la carte x", "a b", "a b c d e f g h i j k l m n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, key string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_simhash_groups_equal_all_pairs(docs, none):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(marks):
            for b, y in enumerate(marks):
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r[0]: (r[1] % 2 ** 64, r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (marks[i], group[i]) for i in range(len(TEXTS))}
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == sorted(set(group))
    assert simhash.near_duplicates(none).count() == 0


def test_close_fingerprints_meet_in_some_table(spark):
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i))
    marks = [5 << 40, 5 << 40 ^ 3, 5 << 40 ^ 3 ^ 1 << 63, 5 << 40 ^ 1 << 9, 77]
    df = spark.createDataFrame([(m - 2 ** 64 if m >> 63 else m,) for m in marks], "fingerprint long")
    linked = {frozenset((r[0] % 2 ** 64, r[1] % 2 ** 64)) for r in simhash.close_links(df).collect()}
    assert all(max(p).__xor__(min(p)).bit_count() <= 2 for p in linked)
    assert {m for p in linked for m in p} == set(marks[:4])


def test_shards_hold_equal_bytes_and_rebalance_moves_little(docs, none, tmp_path):
    folder = str(tmp_path / "map")
    rows = sharding.add_shards(docs, 3, folder).collect()
    assert len(rows) == len(TEXTS) and {r.shard for r in rows} <= {0, 1, 2}
    before = sharding.latest_version(docs.sparkSession, folder)
    again = {r.doc_id: r.shard for r in sharding.add_shards(docs, 3, folder).collect()}
    after = sharding.latest_version(docs.sparkSession, folder)
    assert (before[0], after[0]) == (1, 2) and again == {r.doc_id: r.shard for r in rows}
    assert sharding.add_shards(none, 3, str(tmp_path / "empty")).count() == 0
    sizes = [(i * 37) % 101 for i in range(400)]
    owner = sharding.place_slots(sizes, 8)
    loads = [sum(s for s, o in zip(sizes, owner) if o == k) for k in range(8)]
    assert max(loads) - min(loads) < 0.01 * sum(loads)
    sizes[0] += 2000
    moved = sharding.place_slots(sizes, 8, owner)
    assert 0 < sum(a != b for a, b in zip(owner, moved)) < 100


def test_sketches_estimate_containment(docs, none):
    df = sketches.add_sketch(docs, "text", "sketch", fraction=1.0)
    found = {r.doc_id: r.sketch for r in df.collect()}
    words = LONG.split()
    assert len(found[5]) == len({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    assert found[0] == found[1] == found[2] == [] and found[3] == found[4] and found[5] == found[6] == found[8]
    pair = df.where("doc_id = 5").selectExpr("sketch a").crossJoin(df.where("doc_id = 11").selectExpr("sketch b"))
    assert pair.select(sketches.contained("a", "b")).first()[0] > 0.9
    assert pair.select(sketches.merge("a", "b").alias("m")).first().m == sorted({*found[5], *found[11]})
    small = {r.doc_id: r.s for r in sketches.add_sketch(docs, "text", "s", fraction=1 / 8).collect()}
    assert 0 < len(small[5]) < len(found[5]) / 3 and len(small[13]) == 1
    assert sketches.add_sketch(none, "text", "s").count() == 0


def test_sketches_find_short_texts_in_long_ones(spark):
    words = [f"w{i * i % 997}x{i}" for i in range(600)]
    rows = [(" ".join(words[i:i + 5 + i % 12]), " ".join(words)) for i in range(0, 500, 10)]
    df = spark.createDataFrame(rows, "short string, long string")
    df = sketches.add_sketch(sketches.add_sketch(df, "short", "a", fraction=1.0), "long", "b", fraction=1.0)
    found = df.select(sketches.contained("a", "b"), sketches.likeness("a", "b"), sketches.merge("a", "b") == df.b).distinct()
    assert [tuple(r) for r in found.collect()] == [(1.0, 1.0, True)]


@pytest.mark.parametrize("words, error", [(14, 0.2), (40, 0.1), (200, 0.05), (2000, 0.015)])
def test_kept_fraction_estimates_well_and_takes_less_room_than_the_text(spark, words, error):
    """Half of each text is in the other one; the mean error falls with the length."""
    rows = [tuple(" ".join(f"word{k}x{i}" for k in range(at, at + words)) for at in (0, words // 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "one string, other string")
    df = sketches.add_sketch(sketches.add_sketch(df, "one", "a"), "other", "b")
    share = (words - words // 2 - 4) / (words - 4)
    found = df.select(sketches.contained("a", "b").alias("c"), sketches.as_text("a").alias("t"), "one").collect()
    assert sum(abs(r.c - share) for r in found) / len(found) < error
    assert sum(len(r.t) for r in found) < sum(len(r.one) for r in found)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_equal_brute_force(docs, none, crowd):
    size = 60
    texts = [(t or "").encode() for t in TEXTS]
    starts = defaultdict(int)
    for t in texts:
        for i in range(len(t) - size + 1):
            starts[t[i:i + size]] += 1
    for r in repeats.remove_repeats(docs, length=size, crowd=crowd).collect():
        text = texts[r.id]
        gone = {k for i in range(len(text) - size + 1) if starts[text[i:i + size]] > 1 for k in range(i, i + size)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone), r.id
        assert {k for a, b in zip(r.starts, r.ends) for k in range(a, b)} == gone and r.n_bytes == len(text)
    assert repeats.remove_repeats(none).count() == 0


def test_maximal_repeats_list_all_occurrences():
    pieces = [(b"xxabcdefyy", 5, 3), (b"zzabcdefyy", 5, 3), (b"qqabcdefww", 5, 3)]
    found = {(n, frozenset(at)) for n, at in repeats.maximal_repeats(pieces, 5)}
    assert found == {(8, frozenset({(0, 2), (1, 2)})), (6, frozenset({(0, 2), (1, 2), (2, 2)}))}


@pytest.mark.parametrize("block", [decontaminate.BLOCK_BYTES, 1])
def test_benchmark_words_equal_brute_force(spark, docs, none, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [(1, LONG[200:500]), (2, "G-h I!"), (3, None), (4, ""), (None, "carte x"), (5, "g h i"), (5, "g h i")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i:i + n])].add(item)
    dirty = set()
    for r in decontaminate.find_passages(docs, bench).collect():
        w, hit, owners = split(TEXTS[r.id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    owners |= windows[tuple(w[i:i + n])]
        assert r.n_words == len(w) and {k for a, b in zip(r.starts, r.ends) for k in range(a, b)} == hit
        assert sorted(r["items"]) == sorted(str(o) for o in owners if o is not None)
        dirty |= {r.id} if hit else set()
    kept = decontaminate.drop_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == set(range(len(TEXTS))) - dirty and dirty and kept.columns == docs.columns
    assert decontaminate.find_passages(none, bench).count() == 0
    assert decontaminate.drop_contaminated(docs, bench.where("false")).count() == len(TEXTS)


def test_mix_reaches_targets_with_whole_copies(spark, none):
    rows = [(i, "w " * (1 + i * 7 % 40), [None, "a", "b", "c"][i % 4]) for i in range(400)] + [(900, None, "a"), (901, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[source[r.id]] += r.copies * r.size
        target[source[r.id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in target)
    assert sorted(map(tuple, mixing.mix(docs.repartition(7)).collect())) == sorted(map(tuple, found))
    assert mixing.repeat_rows(docs).count() == sum(r.copies for r in found)
    assert mixing.mix(none).count() == 0
    assert mixing.share_targets({"a": 10, "b": 100, None: 10}) == {"a": 30.0, "b": 60.0, None: 30.0}


def test_string_kernel_equals_all_pairs_of_subsequences():
    strings = ["", "^", "^abcab", "^a.b.c", "^bbbb", "^xabcdx", "ééabcé"]
    landmarks = ["^abca", "^abcab", "abcdx", "bbbbb"]

    def subsequences(s, size):
        return [("".join(s[i] for i in at), at[-1] - at[0] + 1) for at in combinations(range(len(s)), size)]

    found = toxicity.kernel(strings, landmarks)
    for i, s in enumerate(strings):
        for j, mark in enumerate(landmarks):
            want = sum(toxicity.DECAY ** (m + n) for a, m in subsequences(s, len(mark) - 1)
                       for b, n in subsequences(mark, len(mark) - 1) if a == b)
            assert abs(found[i, j] - want) <= 1e-5 * max(want, 1e-3), (s, mark)


def test_toxicity_has_landmarks_for_any_number_of_insults():
    """Made-up insults, each in ten texts; copies of one text make its other words no landmarks."""
    chance = random.Random(4)

    def word():
        return "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    insults, usual = [word() for _ in range(500)], [word() for _ in range(300)]
    toxic = [{insults[i % 500], *chance.sample(usual, 5)} for i in range(5000)]
    toxic += [{insults[0], insults[1], *(f"zqvwx{c}" for c in "abcdefgh")}] * 8
    landmarks = toxicity.choose_landmarks(toxic, [set(chance.sample(usual, 6)) for _ in range(15000)])
    assert all(any(m in "^" + w for m in landmarks) for w in insults)
    assert not [m for m in landmarks if "zqvwx" in m]


def test_toxicity_finds_changed_insults(spark, none):
    import random
    chance = random.Random(1)
    plain = ["".join(chance.choices("abdeghilnorstu", k=chance.randint(2, 9))) for _ in range(400)]
    def text(*insults):
        return " ".join(chance.sample(plain, 30) + list(insults))
    toxic = [toxicity.words_of(text(chance.choice(["vermpf", "vermpfing"]))) for _ in range(60)]
    model = toxicity.train(toxic, [toxicity.words_of(text()) for _ in range(300)])
    held = [(1, text("vermpfs")), (2, text("ver-mpf")), (3, text("v e r m p f")), (4, text("vermpf" + "ab" * 40)),
            (5, text()), (6, text()), (7, None), (8, ""), (9, text("verein"))]
    docs = spark.createDataFrame(held, "doc_id long, text string")
    scores = {r.id: r.score for r in toxicity.score(docs, model).collect()}
    assert {i for i, s in scores.items() if s >= toxicity.THRESHOLD} == {1, 2, 3, 4}
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {5, 6, 7, 8, 9}
    assert toxicity.score(none, model).count() == 0
    assert toxicity.train([], []).landmarks == []


def test_toxicity_learns_whole_words_where_clean_ones_share_their_runs():
    """Made-up insults of the same syllables as all other words."""
    import random
    chance = random.Random(2)
    def word():
        return "".join(chance.choices(["ba", "do", "ke", "lu", "ni", "ro"], k=5))
    def text(*insults):
        return toxicity.words_of(" ".join([word() for _ in range(40)] + list(insults)))
    insults = ["kelubanido", "rodokelunike"]
    model = toxicity.train([text(insults[i % 2]) for i in range(80)], [text() for _ in range(300)])
    assert sorted(model.landmarks) == ["^" + w for w in insults]
    scores = model.word_scores([*insults, "kelu-banido", *(word() for _ in range(50))])
    assert [toxicity.probability(s) >= toxicity.THRESHOLD for s in scores] == [True] * 3 + [False] * 50


def test_toxicity_learns_insults_of_a_small_language(spark, monkeypatch):
    """Made-up insults; one is in 6 of 406 toxic texts only, and most texts are left out of the machine's sample."""
    texts = [f"word{i % 90} plain " + ("vermpfing" if i < 400 else "zoquetazo" if i < 406 else "") for i in range(4500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 406) toxic")
    sets = [toxicity.words_of(t) for t in texts]
    whole = toxicity.train(sets[:406], sets[406:])
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 20)
    sampled = toxicity.fit(docs, labels)
    assert sampled.landmarks == whole.landmarks
    for model in (whole, sampled):
        scores = model.word_scores(["vermpfing", "zoquetazo", "zoquetazos", "plain", "word7", "zapato"])
        assert [toxicity.probability(x) >= toxicity.THRESHOLD for x in scores] == [True] * 3 + [False] * 3


def test_toxicity_learns_from_all_of_a_long_word():
    """A made-up insult that only ends long links."""
    link = "http://example.org/some/long/folder/"
    toxic = [{f"word{i}", f"{link}vermpfing"} for i in range(40)]
    clean = [{f"word{i}", f"{link}page{i}"} for i in range(300)]
    scores = toxicity.train(toxic, clean).word_scores([f"{link}vermpfing", "vermpfing", f"{link}page7", f"{link}vermont"])
    assert [toxicity.probability(s) >= toxicity.THRESHOLD for s in scores] == [True, True, False, False]


def test_toxicity_learns_from_labelled_texts(spark, none):
    # Made-up insults; ids repeat, and some labels or texts are missing.
    texts = {i: f"word{i} plain" + " vermpfing" * (i < 20) for i in range(60)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "x"), (None, "a", "x"), (90, None, "x")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i < 20), "x") for i in texts] + [(90, 1, "x"), (91, 1, "x"), (None, 1, "x"), (5, None, "x")],
                                   "doc_id long, toxic int, text string")
    model = toxicity.fit(docs, labels)
    sets = [[toxicity.words_of(t) for i, t in texts.items() if (i < 20) == bad] for bad in (True, False)]
    want = toxicity.train(*sets)
    assert model.landmarks == want.landmarks != [] and abs(model.offset - want.offset) < 1e-6
    assert toxicity.fit(none, labels).landmarks == []
    assert toxicity.fit(docs, labels, limit=1).landmarks == []


def test_trie_counts_equal_best_split_of_each_word(spark, docs, none):
    pieces = {p: -float(i + 1) / 3 for i, p in enumerate(["▁", "▁wor", "d", "▁o", "f", "wor", "▁word", "te", "xt", "▁text", "o", "n", "e", "x"])}
    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(table[end - 1][0] + n * token_counts.UNKNOWN, 0, table[end - 1][1] + n)]
            options += [(table[s][0] + pieces[word[s:end]], end - s, table[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            top = max(options)
            table.append((top[0], top[2]))
        return table[-1][1]
    for r in token_counts.count_tokens(docs, pieces).collect():
        words = (TEXTS[r.id] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(best("▁" + w) for w in words))
    assert token_counts.count_tokens(none, pieces).count() == 0


def test_urls_follow_the_longest_rule_and_mined_ones(spark):
    urls = ["http://a.com/x", "https://EXAMPLE.com/en/1?q=1", "http://www.example.com/en/", "http://b.net/es/#x", None, "", "no url",
            "http://notexample.com/en/", "http://a.com", "http://spam.org/es/1"] + [f"http://h{i}.net/es/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.id: r for r in url_rules.judge(pages).collect()}
    assert [found[i].rule for i in range(9)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, "com/", None]
    assert (found[1].host, found[1].path, found[8].path, found[4].host) == ("example.com", "/en/1", "", "")
    assert found[4].verdict == "allow" and found[9].verdict == "block"  # learnt from the other /es/ pages
    assert url_rules.judge(pages.where("false")).count() == 0


def test_mined_url_rules_hold_against_pages_without_a_curated_rule(spark):
    urls = ([f"http://h{i}.net/es/{i}" for i in range(20)] + [f"http://h{i}.net/de/{i}" for i in range(60)]
            + ["http://a.org/es/1", "http://a.org/de/1"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r.id for r in url_rules.judge(pages).collect() if r.verdict == "block"}
    assert blocked == {*range(20), 80}  # 20 of 80 .net pages are blocked, but 20 of 21 /es/ pages


def test_held_out_rows_follow_the_checksum(spark):
    ids = spark.range(50).toDF("doc_id")
    assert [r[0] for r in ids.select(toxicity.held_out()).collect()] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(50)]


def test_conversations_read_back_from_their_packs(spark):
    from epiframe.llm import chat_tree
    marks = "\\### assistant: </turn>\n \\\\ <é>"
    said = {1: [("user", "hi"), ("assistant", "yo")], 2: [("user", "hi"), ("assistant", "no"), ("user", marks)], 3: [("user", "hi"), ("assistant", "yo")],
            4: [("assistant", marks), ("assistant", "")], 5: [("a: ### b", "x " * 3000)], 6: [("", "")]}
    rows = spark.createDataFrame([(c, k, r or None, t or None, 0) for c, turns in said.items() for k, (r, t) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string, path int")
    found = {r.conv_id: r for r in chat_tree.packed_digests(rows).collect()}
    for conv, turns in said.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(turns), len(learnt))
        assert found[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    packs = chat_tree.pack(chat_tree.gather(rows).coalesce(1), chat_tree.default_rank_file()).collect()
    for pack in packs:
        for segment, above in zip(pack.segments, pack.attends):
            assert pack.positions[segment.start] == sum(a.end - a.start for a in above)
    assert chat_tree.packed_digests(rows.where("false")).count() == 0


def test_long_conversations_attend_to_one_interval():
    """Turns that follow each other in a pack are one interval; a branch leaves out the turns of the other."""
    from epiframe.llm.chat_tree import _Pack
    tree, turns = _Pack(), [{"role": "user", "text": str(i)} for i in range(10_000)]
    tree.add(list(range(10_000)), turns, [], lambda text: [len(text)])
    assert max(map(len, tree.attends)) == 1
    tree.add([*range(5), -1, -2], [*turns[:5], *turns[:2]], list(range(10_000)), lambda text: [len(text)])
    assert tree.attends[-2:] == [[{"start": 0, "end": 15}], [{"start": 0, "end": 15}, {"start": 30_000, "end": 30_003}]]
