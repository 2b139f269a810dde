"""Helpers that several corpus jobs share: stored intermediate tables, running totals over
large groups, and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_work_dir

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Slices that a large group is cut into before rows are ordered.
SLICES = 4096


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    It cuts the lineage, so a lost executor costs a reread and not the work before.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def hash_slice(order: Column) -> Column:
    """The slice of a 64-bit hash: its top twelve bits."""
    return F.shiftrightunsigned(order, 52).cast("int")


def running_total(df: DataFrame, keys: list[str], slice_col: str, order: list[str], value: str,
                  out: str) -> DataFrame:
    """Add ``out``: the total of ``value`` over a key's rows up to and including this one.

    ``slice_col`` must rise with the first of ``order``.  Slices are summed first and each
    task orders the rows of one slice only, so a key with a third of all rows is spread
    over many tasks.  ``keys`` and ``slice_col`` hold no nulls.
    """
    slices = df.groupBy(*keys, slice_col).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, slice_col, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(slices, [*keys, slice_col])
            .withColumn(out, F.col("_before") + F.sum(value).over(inside)).drop("_before"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``size`` labelled documents outside the held-out fifth.

    The choice follows a hash of the id, so it is the same on every run.  Only the chosen
    ids are broadcast (``size`` bounds them); texts are filtered where they are read.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(size))
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select(F.col("_id").alias("doc_id"), "text", "label")
