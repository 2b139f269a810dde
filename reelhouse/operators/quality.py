"""Profiling and repair of catalog tables: dates, nulls, duplicates, integer ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.dates import (as_date, invalid_date_class, is_invalid_date_text,
                                       text_to_date)

# ----- date texts -------------------------------------------------------------------


def invalid_date_rows(df: DataFrame, column: str = "release_date", limit: int = 20) -> DataFrame:
    """The ``limit`` rows with the smallest id whose date text is present but invalid."""
    return (df.where(is_invalid_date_text(F.col(column)))
            .orderBy("id").limit(limit).select("id", "title", column))


def date_health(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    invalid = is_invalid_date_text(c)
    return df.agg(F.count("*").alias("total"), F.count_if(invalid).alias("invalid"),
                  F.count_if(invalid & (c != "")).alias("invalid_non_empty"),
                  F.count_if(c == "").alias("empty"), F.count_if(c.isNull()).alias("nulls"))


def _with_share(counts: DataFrame, total: int) -> DataFrame:
    share = F.round(F.col("count") * 100.0 / F.lit(total), 2) if total else F.lit(None).cast("double")
    return counts.withColumn("percentage", share.cast("double"))


def invalid_date_values(df: DataFrame, column: str = "release_date") -> DataFrame:
    """Each distinct invalid text with its length, count and share of invalid rows.

    The share's denominator is one scalar, taken with a global count first: the
    number of distinct values is unbounded, so a window over all rows is avoided.
    """
    invalid = df.where(is_invalid_date_text(F.col(column))).select(column)
    total = invalid.count()
    counts = invalid.groupBy(column).agg(F.count("*").alias("count"))
    return (_with_share(counts, total)
            .select(column, F.length(column).cast("int").alias("length"), "count", "percentage")
            .orderBy(F.desc("count"), F.asc(column)))


def invalid_date_patterns(df: DataFrame, column: str = "release_date") -> DataFrame:
    invalid = df.where(is_invalid_date_text(F.col(column)))
    counts = (invalid.groupBy(invalid_date_class(F.col(column)).alias("pattern_type"))
              .agg(F.count("*").alias("count")))
    total = invalid.count()
    return _with_share(counts, total).orderBy(F.desc("count"), F.asc("pattern_type"))


def top_invalid_dates(df: DataFrame, column: str = "release_date", k: int = 10) -> DataFrame:
    """The ``k`` most frequent invalid texts once '' counts as cleaned."""
    c = F.col(column)
    return (df.where(is_invalid_date_text(c) & (c != "")).groupBy(column)
            .agg(F.count("*").alias("count")).orderBy(F.desc("count"), F.asc(column)).limit(k))


def clean_dates(df: DataFrame, column: str = "release_date", all_invalid: bool = False) -> DataFrame:
    """'' becomes NULL; with ``all_invalid`` every invalid text too; valid text stays."""
    c = F.col(column)
    drop = (c == "") | is_invalid_date_text(c) if all_invalid else (c == "")
    return df.withColumn(column, F.when(drop, F.lit(None).cast("string")).otherwise(c))


def conversion_stats(df: DataFrame, column: str) -> DataFrame:
    kind = df.schema[column].dataType.simpleString()
    return df.agg(F.count("*").alias("total_rows"), F.count(column).alias("had_text"),
                  F.count(as_date(F.col(column), kind)).alias("converted"))


def convert_date_column(df: DataFrame, column: str) -> tuple[DataFrame, bool]:
    """All-or-nothing retype to DATE.

    Returns the new frame and whether the retype happened.  One aggregate decides:
    if every non-null value converts, ``column`` is replaced by its DATE and moved
    last; otherwise ``column`` stays and ``<column>_new`` (DATE) is added last.
    """
    kind = df.schema[column].dataType.simpleString()
    converted = as_date(F.col(column), kind)
    stats = df.agg(F.count(column).alias("had"), F.count(converted).alias("ok")).first()
    new = f"{column}_new"
    staged = df.withColumn(new, converted)
    if stats["had"] == stats["ok"]:
        return staged.drop(column).withColumnRenamed(new, column), True
    return staged, False


# ----- nulls and duplicates -----------------------------------------------------------


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, nulls, rows) for columns that hold NULLs; one scan."""
    counts = df.agg(F.count("*").alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
        for c in df.columns])).alias("kv"))
    return (stacked.select(F.lit(table_name).alias("table_name"), "kv.column_name", "kv.nulls",
                           F.col("__rows").cast("long").alias("rows"))
            .where(F.col("nulls") > 0))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of keys (NULL equal to NULL) held by two or more rows, and the row count.
    The per-key count is combined map-side, so a hot key costs one row per task."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))


def content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("inserted_at", "updated_at")]


def duplicate_excess(df: DataFrame) -> DataFrame:
    """Rows minus distinct contents (all columns but the two timestamps); NULLs equal."""
    per_content = df.groupBy(*content_columns(df)).agg(F.count("*").alias("n"))
    totals = per_content.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                             F.count("*").alias("distinct_rows"))
    return totals.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("excess"))


# ----- integer ranges ------------------------------------------------------------------

INT32_MIN, INT32_MAX = -2147483648, 2147483647
_CHECKED_INTS = (T.ByteType, T.ShortType, T.IntegerType)
_CHECKED_FLOATS = (T.FloatType, T.DoubleType)


def integer_range_scan(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, min and max (small integers and floats), whether it needs a
    64-bit integer, and why.  All statistics come from one aggregate of the table."""
    spark = df.sparkSession
    checked = [f for f in df.schema.fields if isinstance(f.dataType, _CHECKED_INTS + _CHECKED_FLOATS)]
    aggs = [F.count("*").alias("__rows")]
    for f in checked:
        c = F.col(f.name).cast("double")
        aggs += [F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max"),
                 F.max(F.abs(c - F.rint(c))).alias(f"{f.name}__frac")]
    stats = df.agg(*aggs).first() if checked else None
    rows = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        lo = hi = None
        flag, reason = False, ""
        if stats is not None and f in checked:
            lo, hi = stats[f"{f.name}__min"], stats[f"{f.name}__max"]
            if lo is None:
                reason = "all NULL"
            elif isinstance(f.dataType, _CHECKED_FLOATS) and (lo < INT32_MIN or hi > INT32_MAX):
                if (stats[f"{f.name}__frac"] or 0.0) == 0.0:
                    flag, reason = True, "DOUBLE with integer values out-of-range"
                else:
                    reason = "DOUBLE non-integer values out-of-range"
        rows.append((table_name, f.name, kind, lo, hi, flag, reason))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, data_type STRING, "
                                       "min_value DOUBLE, max_value DOUBLE, needs_widening BOOLEAN, "
                                       "reason STRING")


def widen_integers(df: DataFrame, flagged: Sequence[str]) -> DataFrame:
    """Cast flagged columns and any ``id`` column to BIGINT, keeping column order."""
    targets = set(flagged) | ({"id"} & set(df.columns))
    return df.select(*[F.col(c).cast("long").alias(c) if c in targets else F.col(c) for c in df.columns])
