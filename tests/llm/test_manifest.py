"""Hash trees against a plain version, on small documents that the tests build."""

import hashlib

from pyspark.sql import functions as F

from reelhouse.llm import manifest

DOCS = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, tree STRING, place STRING"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0]


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proven(spark, rows):
    df = spark.createDataFrame([(*r, "t", "p") for r in rows], DOCS)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    return manifest.prove(df.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"),
                                    manifest.leaf_digest({"text": changed}).alias("received")))


def test_every_leaf_reaches_the_root(spark):
    rows = [(i, None if i % 3 else "web", "en", i, f"é {i}") for i in range(586)]
    rows += [(1000 + i, "x", None, None, "a") for i in range(8)] + [(2000, "x", "", 1, "alone"), (2001, None, "fr", None, None)]
    rows += [(3000 + i, "x", f"l{i:02}", 1, "a" * 40_000) for i in range(9)] + [(7, "web", "en", 7, "again")] * 2
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        trees.setdefault(row[2], []).append(leaf(row))
    subroots = {lang: top_of(leaves) for lang, leaves in trees.items()}
    root = top_of([subroots[lang] for lang in sorted(trees, key=lambda x: (x is not None, x or ""))])
    got = manifest.check_received(proven(spark, rows), "received").collect()
    langs = {leaf(r): r[2] for r in rows}
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    for r in got:
        assert r["root"] == root and r["subroot"] == subroots[langs[r["leaf"]]]
        unchanged = r["doc_id"] % 5 != 0 or r["doc_id"] == 2001
        assert r["verified"] == unchanged and (r["folded_root"] == root) == unchanged


def test_proof_of_a_single_leaf_and_of_none(spark):
    row = (3, "s", "en", 1, "a")
    got = manifest.check_received(proven(spark, [row]), "received").first()
    assert got["leaf"] == got["subroot"] == got["root"] == leaf(row) and got["proof_sha256"] == sha("") and got["verified"]
    assert proven(spark, []).count() == 0
    assert manifest.check_received(proven(spark, [(None,) * 5] * 2), "received").where("verified").count() == 2
