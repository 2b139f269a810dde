"""Mix sources to target weights by weighted fair queueing.

The documents of a source are shuffled by a hash and put in line.  A document's virtual
finish time is the source's running total of words up to and with it, divided by the
source's target; every source therefore reaches its own target at time 1.  All sources'
documents are then ordered by finish time and taken until the total budget is used.  A
source whose target exceeds its size starts its line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import SLICES, WORD, documents, hash_slice, running_total, stored

_SOURCE = ("no_source", "source_name")


def source_targets(sources: DataFrame, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``weight`` and ``source_size``.

    The targets share ``share`` of all sizes by weight.  None exceeds ``repeats`` times its
    source's size; what is cut off goes to the others by weight.  Sources are visited by
    size per weight: those that are full at the common level come first, so one ordered
    pass finds the level.
    """
    full = F.col("source_size") * repeats
    visit = Window.orderBy(full / F.col("weight"), *_SOURCE)
    before = visit.rowsBetween(Window.unboundedPreceding, -1)
    onward = visit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(full.cast("double"), F.col("weight") * F.max("_level").over(everything)))
            .drop("_level"))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, the null source last."""
    place = F.row_number().over(Window.orderBy(*_SOURCE)) - 1
    return sources.withColumn("weight", place % 3 + 1)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mixing_plan(docs: DataFrame, weigh=cycling_weights, share: float = 1.0, repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """Per distinct row (``row_key``): ``size, source_size, target, times``.

    ``size`` is the number of words and ``times`` how often the mix takes the row.
    ``weigh`` adds ``weight`` to the table of sources.  Rows that repeat another in id,
    source and text stand in line together.  An empty text is never taken.
    """
    words = stored(
        docs.select(_row_key().alias("row_key"), F.col("source").isNull().alias("no_source"),
                    F.coalesce("source", F.lit("")).alias("source_name"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("row_key", *_SOURCE, "size").agg(F.count(F.lit(1)).alias("copies")), "mix-sizes")
    line = words.withColumn("all", F.col("size") * F.col("copies")).withColumn("turn", F.xxhash64("row_key", F.lit(seed)))
    sources = source_targets(weigh(line.groupBy(*_SOURCE).agg(F.sum("all").alias("source_size"))), share, repeats)
    line = running_total(line.withColumn("slice", hash_slice(F.col("turn"))), [*_SOURCE], "slice",
                         ["turn", "row_key"], "all", "reached")
    line = stored(line.join(sources, [*_SOURCE])
                  .select("row_key", "size", "all", "source_size", "target", "reached"), "mix-line")

    def finish(lap: Column) -> Column:
        return F.try_divide(lap * F.col("source_size") + F.col("reached"), F.col("target"))

    taken = (line.where("size > 0").withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .select("row_key", "lap", "all", finish(F.col("lap")).alias("finish"), "target")
             .where(F.col("finish") - F.col("all") / F.col("target") < 1)
             .withColumn("slice", F.floor(F.least("finish", F.lit(2.0)) * (SLICES / 2)).cast("int")))
    taken = running_total(taken, [], "slice", ["finish", "row_key", "lap"], "all", "used")
    budget = line.agg(F.coalesce(F.sum("all"), F.lit(0)) * share).first()[0]
    last = taken.where(F.col("used") <= budget).agg(F.max("finish")).first()[0] or 0.0
    laps = F.array(*[F.coalesce((finish(F.lit(n)) <= last).cast("int"), F.lit(0)) for n in range(repeats)])
    return line.select("row_key", "size", "source_size", "target",
                       F.when(F.col("size") > 0, F.aggregate(laps, F.lit(0), lambda a, b: a + b))
                       .otherwise(0).alias("times"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: a row taken twice is there twice, others are left out.

    ``settings`` are those of :func:`mixing_plan`.
    """
    plan = mixing_plan(docs, **settings).where("times > 0").select("row_key", "times")
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    return (rows.join(plan, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("row.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by cycling weights takes.

    Returns ``doc_id, size, source_size, target, taken``, one row per document.
    """
    docs = documents(spark, folder)
    rows = docs.select("doc_id", _row_key().alias("row_key"))
    return rows.join(mixing_plan(docs), "row_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
