"""Near copies, packing, token counts and the two classifiers: against brute force, a round
trip or held-out accuracy, on small rows that the tests build."""

import os
import random
import zlib
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from reelhouse.llm import near_dedup, packing, quality, token_counts, toxicity
from reelhouse.llm.links import components

DOCS = "doc_id BIGINT, text STRING, node STRING, size STRING"


def docs(spark, rows):
    return spark.createDataFrame([(*r, "n", "s") for r in rows], DOCS)


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randint(0, 300)) for _ in range(n)]


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 20)  # also reach nodes that branch and those no token splits
    rng = random.Random(4)
    texts = []
    for group in range(12):
        base = words(rng, 120)
        for _ in range(60 if group == 0 else rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randint(0, 999))
            texts.append(" ".join(copy))
    texts += [texts[0], "one two", "ONE\ttwo", "one", None, "", " \n ", " ".join(words(rng, 30_000))]
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    table = docs(spark, list(enumerate(texts)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_groups(table, 3, 85).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    left = near_dedup.drop_near_copies(table, 3, 85)
    assert left.columns == table.columns and {r["doc_id"] for r in left.collect()} == set(root)


def test_copies_that_resemble_only_their_original_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 20)
    rng = random.Random(5)
    original = [f"w{i}" for i in range(100)]
    texts = [" ".join(original)]
    for copy in range(300):  # 93 of 107 words in common with the original, about 87 of 113 with each other
        changed = set(rng.sample(range(100), 7))
        texts.append(" ".join(f"c{copy}x{i}" if i in changed else w for i, w in enumerate(original)))
    got = near_dedup.near_groups(docs(spark, list(enumerate(texts, 1))), 1, 85)
    assert {r["component_id"] for r in got.collect()} == {1}


def test_copies_among_pages_with_a_long_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 20)
    common = [f"w{i}" for i in range(85)]
    pages = [common + [f"p{page}x{i}" for i in range(15)] for page in range(300)]  # 85 of 115 words in common
    twins = [page[:-2] + [f"t{i}", f"u{i}"] for i, page in enumerate(pages[:30])]
    table = docs(spark, [(i, " ".join(page)) for i, page in enumerate(pages + twins)])
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(table, 1, 85).collect()}
    assert got == {i: i % 300 for i in range(330)}


def test_a_token_that_half_of_a_node_shares_still_splits_it(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 20)
    sketch = [bytearray([1] * 70) for _ in range(100)]
    for i in range(40):
        sketch[i][1] = 2 + i // 4  # the second token of the first tree
    rows = [(i, [7], bytes(s)) for i, s in enumerate(sketch)]
    nodes, unsplit = near_dedup._nodes(spark.createDataFrame(rows, "doc_id BIGINT, roots ARRAY<BIGINT>, sketch BINARY"))
    assert {r["doc_id"] for r in unsplit.collect()} == set(range(40, 100))
    assert nodes.groupBy("node").count().collect() and {r["doc_id"] for r in nodes.collect()} == set(range(40))


def test_sketches_lose_fewer_pairs_than_trees():
    tokens = near_dedup.TREES * (near_dedup.DEPTH + 1)
    for alike in (0.8, 0.85):
        lost = sum(comb(tokens, k) * alike**k * (1 - alike)**(tokens - k)
                   for k in range(tokens) if k < (alike - near_dedup.MARGIN) * tokens)
        assert lost < (1 - alike)**near_dedup.TREES


def test_no_documents_have_no_near_copies(spark):
    assert near_dedup.near_groups(docs(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    got = dict(map(tuple, components(links).collect()))
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_pieces_cover_documents_and_sequences(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(0, 60))) for _ in range(80)]
    # Invented strings that take the tokenizer's special ways.
    texts += ["ΟΔΟΣ, İ don't <|endoftext|> é ½ 한국어...!?", None, "", "x\ty\r\n z", texts[3], " ".join(words(rng, 900))]
    tokenizer = Tokenizer.from_file(packing.word_bpe())
    rows = packing.pack(docs(spark, list(enumerate(texts)) + [(3, texts[3])]), packing.word_bpe(), 64).toPandas()
    want = []
    for i, text in [*enumerate(texts), (3, texts[3])]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(i, n, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for n, at in enumerate(range(0, len(ids), 64))]
    assert sorted(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    rows = rows.sort_values(["sequence_id", "offset"])
    held = rows.groupby("sequence_id")["length"]
    assert (held.cumsum() - rows["length"] == rows["offset"]).all() and held.sum().max() <= 64
    assert held.ngroups <= -(-rows["length"].sum() // 64) + 1
    assert packing.pack(docs(spark, []), packing.word_bpe()).count() == 0


def test_each_sequence_is_as_full_as_can_be():
    rng = random.Random(6)
    for _ in range(50):
        lengths = sorted({rng.randint(2, 30) for _ in range(6)}, reverse=True)
        left = {n: rng.randint(1, 3) for n in lengths}
        sums = {0}
        for n in lengths:
            for _ in range(left[n]):
                sums |= {s + n for s in sums}
        room = rng.randint(1, 60)
        chosen = packing._fill(room, lengths, left)
        assert sum(chosen) == max(s for s in sums if s <= room) and all(chosen.count(n) <= left[n] for n in chosen)


def test_piece_counts_match_longest_match(spark):
    rng = random.Random(7)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 6))).encode() for _ in range(60)}
    automaton = token_counts.build(pieces)
    for _ in range(500):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 14))).encode()
        at = count = 0
        while at < len(word):
            at += next(n for n in range(len(word) - at, 0, -1) if n == 1 or word[at:at + n] in pieces)
            count += 1
        assert token_counts.count_pieces(automaton, word) == count
    count = token_counts.token_counter(spark, token_counts.byte_vocabulary(token_counts.byte_bpe()))
    assert [r[0] for r in docs(spark, [(1, None), (2, ""), (3, "the the")]).select(count("text")).collect()] == [0, 0, 2]


def test_white_space_counts_as_in_a_plain_longest_match(spark):
    vocabulary = set(token_counts.byte_vocabulary(token_counts.byte_bpe()))

    def longest(unit):
        at = count = 0
        while at < len(unit):
            at += next(n for n in range(len(unit) - at, 0, -1) if n == 1 or unit[at:at + n] in vocabulary)
            count += 1
        return count

    # Each text with the units that are matched by themselves.
    cases = [["a", "\n\n\n\n       ", " b"], ["if", " x:", "\n   ", " return"], ["  ", " a"], ["a", "\t", "b", " \n"], ["a", " b"], ["a", "\n", "b"]]
    texts = docs(spark, [(i, "".join(units)) for i, units in enumerate(cases)])
    count = token_counts.token_counter(spark, vocabulary)
    got = {r["doc_id"]: r["n"] for r in texts.select("doc_id", count("text").alias("n")).collect()}
    assert got == {i: sum(longest(u.encode()) for u in units) for i, units in enumerate(cases)}


def _labelled(spark, mark):
    """Texts of random words; every third one is marked and labelled 1."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, rng.randint(20, 80))
        if i % 3 == 0:
            text = mark(rng, text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0), int(i % 3 == 0)))
    rows += [(1000, None), (1001, ""), (1002, "w " * 50_000)]
    labels += [(5000, 1, 1), (1001, None, None)]
    return docs(spark, rows), spark.createDataFrame(labels, "doc_id BIGINT, toxic INT, quality INT")


def _held_out(scores):
    return [(s >= 0.5) == (i % 3 == 0) for i, s in scores.items() if i < 600 and zlib.crc32(str(i).encode()) % 5 == 0]


def test_toxic_texts_are_told_apart(spark):
    # Stand-ins for toxic words, invented for the test.
    bad = ["grumblefex", "snarvok", "plimdor"]
    table, labels = _labelled(spark, lambda rng, t: t + rng.choices(bad, k=4))
    scores = {r["row"]["doc_id"]: r["toxicity"] for r in toxicity.scored(table, toxicity.train(table, labels)).collect()}
    hits = _held_out(scores)
    assert len(hits) > 80 and sum(hits) / len(hits) > 0.97
    assert scores[1000] < 0.5 and scores[1000] == scores[1001]
    left = toxicity.drop_toxic(table, labels)
    assert left.columns == table.columns and left.count() == sum(s < 0.5 for s in scores.values())


def test_quality_is_learned(spark):
    table, labels = _labelled(spark, lambda rng, t: [w + "###" for w in t])
    score = quality.quality_score(table, quality.train(table, labels))
    scores = dict(map(tuple, table.select("doc_id", score("text")).collect()))
    hits = _held_out(scores)
    assert len(hits) > 80 and sum(hits) / len(hits) > 0.97 and all(0 <= s <= 1 for s in scores.values())


def test_classifiers_fit_without_labels(spark):
    table, labels = _labelled(spark, lambda rng, t: t)
    none = labels.limit(0)
    assert toxicity.drop_toxic(table, none).count() == table.count()
    assert len(quality.train(table, none)) == quality.BUCKETS
