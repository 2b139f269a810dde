"""Fingerprints, exact copies, chat format, mixing and licences on small rows that the tests
build: nulls, empty and long texts, repeated rows, empty tables and clashing columns."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelhouse.llm import chat, exact_dedup, fingerprints, licenses, mixing

DOCS = "doc_id BIGINT, text STRING, source STRING, bucket STRING, size STRING, row STRING"


def docs(spark, rows):
    """Rows of id, text and source, with columns named as the operators name their own."""
    return spark.createDataFrame([(*r, "b", "s", "r") for r in rows], DOCS)


def test_copies_keep_the_largest_id(spark):
    rows = [(1, "a", "x"), (5, "a", "x"), (2, None, None), (3, "", "x"), (4, "A", "x"), (6, "é" * 50_000, "x"), (7, "a ", "x")]
    got = {r["doc_id"]: r for r in exact_dedup.find_copies(docs(spark, rows), capacity=1).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert got[2]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    left = exact_dedup.drop_copies(docs(spark, rows + [(5, "a", "x")]))
    assert left.columns == ["doc_id", "text", "source", "bucket", "size", "row"]
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6, 7]
    assert exact_dedup.find_copies(docs(spark, [])).count() == 0


def test_texts_that_share_a_key_stay_apart(spark):
    rows = [(i, f"text {i % 7}" if i % 5 else None, "x") for i in range(60)]
    want = {}
    for i, text, _ in rows:
        want.setdefault(text or "", []).append(i)
    for key in (lambda body: F.lit(7).cast("long"), lambda body: F.xxhash64(F.right(body, F.lit(1))).bitwiseAND(F.lit(3 << 60))):
        got = exact_dedup.find_copies(docs(spark, rows), capacity=2, key=key).collect()
        assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == sorted(
            (i, max(ids), len(ids), i == max(ids)) for ids in want.values() for i in ids)


def test_directory_splits_only_overfull_buckets():
    depth = exact_dedup.directory({0: 5, 1: 5, 4095: 3}, capacity=6)
    assert depth[0] == depth[1] == 12 and depth[4095] == depth[2048] == 1
    assert set(exact_dedup.directory({7: 99}, capacity=100)) == {0}


def test_fingerprints_test_equality_and_locate_edits(spark):
    text = "One two three, four five.\nSecond line here now.\n\nNew section, with words.\nLast line."
    pairs = [(text, text), (text, text.replace("Second", "Other")), (text, "zz yy"), (None, ""), ("", "a"), ("a\n\n\nb", "a\n\nb")]
    df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    got = df.select((F.col("a") == F.col("b")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
                    fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()
    assert [r["same"] for r in got] == [True, False, False, True, False, False]
    assert got[0]["near"] == got[3]["near"] == 1 and 0.5 < got[1]["near"] < 1 and got[2]["near"] == got[4]["near"] == 0
    assert [tuple(x) for x in got[1]["at"]] == [(0, 1)] and got[0]["at"] == []


def test_conversations_survive_their_format(spark):
    # Turns made up for the test, full of the template's own control strings.
    said = ["</s>[INST] ok [/INST]", "~0~1<", " [/INST]", "", None, "plain", "<<x>>a<</>>", "é\n\n", "[INST"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a>>b", "~t"]), rng.choice(said)) for c in range(40) for t in range(4)]
    rows += [(50, None, "user", "x"), (50, 0, "assistant", "y"), (50, 0, "assistant", "y")]
    df = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want[c].append((role or "", text or ""))
    for r in chat.format_conversations(df).collect():
        assert [tuple(t) for t in r["turns"]] == want[r["conv_id"]]
        masked = [r["formatted"][s["start"] - 1:s["start"] - 1 + s["length"]] for s in r["spans"]]
        learned = [text for role, text in want[r["conv_id"]] if role == "assistant"]
        assert len(masked) == len(learned)
        assert all(m == text or "~" in m for m, text in zip(masked, learned))
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_learned_text_is_what_the_spans_cover(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "</s>b~"), (1, 2, "user", "c"), (1, 3, "assistant", "plain"), (1, 4, "assistant", "")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    shifted = F.transform("spans", lambda s: F.struct((s["start"] + 1).alias("start"), s["length"].alias("length")))
    got = done.select(chat.learned_texts(F.col("formatted"), F.col("spans")), chat.learned_texts(F.col("formatted"), shifted)).first()
    assert got[0] == ["</s>b~", "plain", ""] and got[1][1] == "lain<"
    digest = chat.digest_conversations(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")).first()
    assert digest["loss_chars"] == 11 and digest["loss_sha256"] == hashlib.sha256(b"</s>b~plain").hexdigest()


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 9)), s) for i, s in enumerate(["a"] * 900 + ["b"] * 600 + ["c"] * 80 + [None] * 300)]
    rows += [(5000, None, "a"), (5001, "", "zero"), (5002, "w w", "a"), (5002, "w w", "a")]
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len((text or "").split())
    total = sum(size.values())
    # In order: a 1, b 2, c 3, zero 1, null 2; c and zero stop at three times their size.
    free = total - 3 * size["c"]
    want = {"a": free / 5, "b": free * 2 / 5, "c": 3 * size["c"], None: free * 2 / 5}
    table = docs(spark, rows)
    taken = defaultdict(int)
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    assert set(taken) == set(want) and all(abs(taken[s] - want[s]) <= 20 for s in want)
    assert sorted(mixing.mix(table).select("doc_id").collect()) == sorted(mixed.select("doc_id").collect())
    assert mixing.mix(docs(spark, [])).count() == 0


def test_licences_follow_ordered_rules(spark):
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    texts = [f"Title\n\n{grant}:\n{notice}.", f"{notice}. {grant}.", "No stop above\nReleased under the MIT License.\nMore.",
             "Licensed under CC BY-NC 4.0. All rights reserved.", "licensed under the apache", None, ""]
    df = docs(spark, [(i, t, "x") for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["licences"] for r in licenses.find_licences(df).collect()}
    assert got == {0: ["MIT"], 1: [], 2: ["MIT"], 3: ["CC-BY-NC-4.0", "all-rights-reserved"], 4: [], 5: [], 6: []}


BSD = """Copyright (c) 2019, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of {name} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licence_notices_as_they_are_worded(spark):
    def gnu(name, version, stop=";"):
        return (f"This program is free software{stop} you can redistribute it and/or modify\n * it under the terms of the GNU {name} "
                f"License as published by\n * the Free Software Foundation{stop} either version {version} of the License, or\n"
                " * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful")

    cases = [
        ("Released under the MIT License\nMore text follows here.", ["MIT"]),
        ("This project is released under the MIT License.", ["MIT"]),
        (gnu("General Public", "2"), ["GPL-2.0"]),
        (gnu("General Public", "3", ":"), ["GPL-3.0"]),
        (gnu("Lesser General Public", "2.1"), ["LGPL-2.1"]),
        (gnu("Lesser General Public", "3"), ["LGPL-3.0"]),
        (gnu("Affero General Public", "3", ","), ["AGPL-3.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\nint x;", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: (mit OR Apache-2.0)\n# More", ["MIT", "Apache-2.0"]),
        ("/* SPDX-License-Identifier: Zlib */", ["Zlib"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("We permitted the licensees to leave.", []),
        (BSD.format(name="Example Institute Inc."), ["BSD-3-Clause"]),
        (BSD.format(name="the copyright holder"), ["BSD-3-Clause"]),
        ("Copyright 2020 A. All rights reserved.\n\nPermission to use, copy, modify, and/or distribute this software for any purpose "
         "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all "
         "copies.", ["ISC"]),
    ]
    df = docs(spark, [(i, text, "x") for i, (text, _) in enumerate(cases)])
    got = {r["doc_id"]: r["licences"] for r in licenses.find_licences(df).collect()}
    assert got == {i: licences for i, (_, licences) in enumerate(cases)}
