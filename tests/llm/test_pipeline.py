"""The corpus pipeline on a small folder that holds each kind of document it must treat."""

import random

import corpus_pipeline


def test_pipeline_packs_one_clean_document_of_each_group(spark, scratch):
    rng = random.Random(3)
    # Stand-ins for toxic words, invented for the test.
    bad = ["grumblefex", "snarvok", "plimdor"]

    def words(n):
        return [rng.choice("abcdefghij") + str(rng.randint(0, 300)) for _ in range(n)]

    rows = {i: " ".join(words(60) + (rng.choices(bad, k=4) if i % 3 == 0 else [])) for i in range(300)}
    long = words(200)
    rows |= {1001: " ".join(long), 1002: " ".join(long), 1003: " ".join([*long[:-1], "changed"]), 1004: " ".join(words(9000)), 1005: None}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
                          "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)],
                          "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    packed = {r["doc_id"] for r in pieces}
    assert not {i for i in range(300) if i % 3 == 0} & packed
    # The mix takes no empty text.
    assert packed - {1001, 1002, 1003} == {i for i in range(300) if i % 3} | {1004} and len(packed & {1001, 1002, 1003}) == 1
    assert sum(r["doc_id"] == 1004 for r in pieces) > 1 and max(r["offset"] + r["length"] for r in pieces) <= 4096
