"""Keyed changes to catalog tables, written as joins and aggregates.

Plain Parquet has no UPDATE, so each change builds the table's next version: stub
inserts are an anti join plus a union, updates a left join with a match flag, deletes
an anti join, deduplication a keyed aggregate.  Keys are not enforced by storage, so
these operators carry uniqueness themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_ids(ids: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``n`` ids drawn without replacement (all when ``n <= 0`` or too few).

    Ordering by a seeded 64-bit hash is a uniform random permutation that every task
    computes on its own; ``orderBy(..).limit(n)`` keeps only ``n`` rows per task
    before the final merge.  The same seed gives the same subset.
    """
    if n <= 0:
        return ids
    return ids.orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id")).limit(n)


def worklist_minus_ledger(ids: DataFrame, ledger: DataFrame, step: str) -> DataFrame:
    """Ids not yet recorded in the ledger for ``step``.

    Merged at every size: the ledger only grows, and a job of many rounds would send all of it
    through the driver in each.
    """
    done = ledger.where(F.col("step") == step).select("id").distinct()
    return ids.join(done.hint("merge"), "id", "left_anti")


def rows_held(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose id is in ``table``.

    The table's ids are first reduced to those of the batch, so a small batch moves few ids
    however large the table is.
    """
    held = table.select("id").join(batch.select("id"), "id", "left_semi")
    return batch.join(held, "id", "left_semi")


def insert_stubs(table: DataFrame, new_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows for ids absent from ``table``: only id and timestamps, other columns NULL."""
    fresh = new_ids.select("id").distinct().join(table.select("id"), "id", "left_anti")
    typed = [F.col("id") if c == "id" else
             F.lit(run_ts).cast("timestamp_ntz").alias(c) if c in ("inserted_at", "updated_at") else
             F.lit(None).cast(table.schema[c].dataType).alias(c)
             for c in table.columns]
    return fresh.select(*typed)


def update_from_batch(table: DataFrame, batch: DataFrame, attributes: Sequence[str],
                      run_ts: dt.datetime) -> DataFrame:
    """Overwrite ``attributes`` of rows whose id is in ``batch``, NULLs included.

    ``batch`` must hold one row per id.  ``updated_at`` becomes ``run_ts``,
    ``inserted_at`` is kept; ids not in ``table`` insert nothing.
    """
    incoming = batch.select(F.col("id").alias("__id"), F.lit(True).alias("__hit"),
                            *[F.col(a).alias(f"__new_{a}") for a in attributes])
    joined = table.join(incoming, table["id"] == incoming["__id"], "left")
    hit = F.col("__hit").isNotNull()
    out = []
    for c in table.columns:
        if c in attributes:
            out.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def remove_ids(table: DataFrame, dead: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is not among ``dead``'s ids."""
    return table.join(dead.select(F.col("id").alias(key)).distinct(), key, "left_anti")


def _asc_nulls_last(c: Column) -> Column:
    return F.struct(c.isNull(), c)


def _desc_nulls_last(ts: Column) -> Column:
    return F.struct(ts.isNull(), -F.unix_micros(ts.cast("timestamp")))


def dedup_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the greatest ``inserted_at``, ties to the
    row first by the other columns in table order, ascending, NULLs last.

    Written as ``min`` of a struct whose first fields are the sort key, so the choice
    is an ordinary aggregate: rows are combined within each task before the shuffle,
    and a key repeated millions of times costs one row per task.
    """
    others = [c for c in df.columns if c not in keys and c != "inserted_at"]
    order = F.struct(_desc_nulls_last(F.col("inserted_at")).alias("__ts"),
                     *[_asc_nulls_last(F.col(c)).alias(f"__{i}") for i, c in enumerate(others)])
    best = df.groupBy(*keys).agg(F.min(F.struct(order.alias("o"), F.struct(*df.columns).alias("row"))).alias("b"))
    return best.select(*[F.col(f"b.row.{c}").alias(c) for c in df.columns])


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, rows`` of the keys that more than one row holds (NULL equal to NULL)."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")


def dedup_repeated(df: DataFrame, repeated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``dedup_latest`` where only rows of the ``repeated`` keys are compared; the others pass."""
    named = repeated.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(named, same, "left_anti").unionByName(dedup_latest(df.join(named, same, "left_semi"), keys))


def dedup_earliest(df: DataFrame) -> DataFrame:
    """One row per content (all columns but the timestamps, NULL equal to NULL): the
    least ``inserted_at``, then least ``updated_at``."""
    content = [c for c in df.columns if c not in ("inserted_at", "updated_at")]
    order = F.struct(_asc_nulls_last(F.col("inserted_at")), _asc_nulls_last(F.col("updated_at")))
    best = df.groupBy(*content).agg(F.min(F.struct(order.alias("o"), F.col("inserted_at"),
                                                   F.col("updated_at"))).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) if c in ("inserted_at", "updated_at") else F.col(c)
                         for c in df.columns])


def backfill_nulls(table: DataFrame, patch: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Fill only NULL ``columns`` from ``patch`` (one row per key); '' is not NULL.
    Other columns, timestamps included, are unchanged."""
    incoming = patch.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                            *[F.col(c).alias(f"__p_{c}") for c in columns])
    cond = None
    for k in keys:
        part = table[k] == incoming[f"__k_{k}"]
        cond = part if cond is None else cond & part
    joined = table.join(incoming, cond, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"__p_{c}")).alias(c) if c in columns else F.col(c)
                           for c in table.columns])
