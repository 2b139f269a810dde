"""Exact deduplication with an extendible-hash index kept on shared files.

Each text has a 64-bit key.  A bucket is named by the leading bits of its keys; the directory
starts with one bucket and doubles as long as a bucket holds more keys than its capacity.
The tasks that own a key compare the bytes of the texts under it and choose the row to keep.
Different texts under one key form a chain, and each of them gets an entry of its own.
Repeated texts are combined inside each task before anything moves, so a text that a third
of the rows share reaches its owner once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents, hash_slice, stored

#: Directory entries are told apart by at most this many leading key bits.
MOST_BITS = 12


def directory(counts: dict[int, int], capacity: int) -> list[int]:
    """The number of leading bits that names the bucket of each 12-bit key prefix.

    ``counts`` has the entries per prefix.  A bucket over ``capacity`` is split in two by
    one more bit until it fits or no bit is left.
    """
    depth = [0] * (1 << MOST_BITS)
    pending = [(0, 0)]
    while pending:
        bits, name = pending.pop()
        width = 1 << (MOST_BITS - bits)
        held = range(name * width, (name + 1) * width)
        if bits < MOST_BITS and sum(counts.get(p, 0) for p in held) > capacity:
            pending += [(bits + 1, 2 * name), (bits + 1, 2 * name + 1)]
        else:
            for p in held:
                depth[p] = bits
    return depth


def bucket_of(key: Column, depth: list[int]) -> Column:
    """First 12-bit prefix of the bucket that holds ``key``."""
    starts = [p >> (MOST_BITS - d) << (MOST_BITS - d) for p, d in enumerate(depth)]
    return F.element_at(F.array(*map(F.lit, starts)) if len(set(starts)) > 1 else F.array_repeat(F.lit(0), 1 << MOST_BITS),
                        hash_slice(key) + 1)


def text_key(body: Column) -> Column:
    return F.xxhash64(body)


def _entries(texts: DataFrame) -> DataFrame:
    """One row per distinct text of ``id, body, key, bucket``, found under its key."""
    owned = stored(
        texts.groupBy("bucket", "key")
        .agg(F.collect_set("body").alias("chain"), F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.size("chain").alias("texts"), F.sha2(F.col("chain")[0], 256).alias("text_sha256"),
                "keep_id", "group_size"), "text-keys")
    alone, chained = owned.where("texts = 1").drop("texts"), owned.where("texts > 1").select("bucket", "key")
    if chained.isEmpty():
        return alone
    apart = (texts.join(chained, ["bucket", "key"], "left_semi").groupBy("bucket", "key", "body")
             .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    return alone.union(apart)


def build_index(docs: DataFrame, capacity: int = 1_000_000, key: Callable[[Column], Column] = text_key) -> tuple[DataFrame, list[int]]:
    """Index the distinct texts of ``docs``; returns the index and its directory.

    The index has ``bucket, key, text_sha256, keep_id, group_size``: the largest doc_id
    that has the text and the number of rows that have it.  The directory follows an
    estimate of the distinct keys, so a bucket may exceed ``capacity`` by a few percent.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").alias("id"), body.alias("body"), key(body).alias("key"))
    counts = texts.groupBy(hash_slice(F.col("key")).alias("prefix")).agg(F.approx_count_distinct("key").alias("keys"))
    depth = directory({r["prefix"]: r["keys"] for r in counts.collect()}, capacity)
    index = (_entries(texts.withColumn("bucket", bucket_of(F.col("key"), depth)))
             .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    return stored(index, "text-index"), depth


def find_copies(docs: DataFrame, capacity: int = 1_000_000, key: Callable[[Column], Column] = text_key) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; a null text counts as empty.  Of equal texts the row
    with the largest doc_id is kept.  Rows that repeat both id and text have the same
    result; a group whose ids are all null has a null ``keep_id`` and is kept.
    """
    index, depth = build_index(docs, capacity, key)
    body = F.coalesce("text", F.lit(""))
    rows = (docs.select(F.col("doc_id").alias("doc_id"), key(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
            .withColumn("bucket", bucket_of(F.col("key"), depth)))
    return rows.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest doc_id.

    Rows that repeat id and text are kept once.
    """
    body = F.coalesce("text", F.lit(""))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                        F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
    index, _ = build_index(docs, capacity)
    keep = index.select("key", "text_sha256", F.col("keep_id").alias("id"))
    match = [whole["key"] == keep["key"], whole["text_sha256"] == keep["text_sha256"], whole["id"].eqNullSafe(keep["id"])]
    # Only the rows to keep carry their text on; repeats of one id and text are rare here.
    kept = whole.join(keep, match, "left_semi")
    return kept.dropDuplicates(["key", "text_sha256"]).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them stays."""
    return find_copies(documents(spark, folder))
