"""Exact order statistics without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of a group in one task,
which does not survive a large, high-cardinality column.  Here ranks are found by radix
selection.  A number's bits, read as an integer, sort as the number does.  The first scan
counts values by their leading bits, which tells where each wanted rank lies; the next one
counts only the values there by their next bits, and the third by all that are left.  All
measures and ranks share the scans, and most end after the second, when every rank lies
among equal values.

Counts are combined inside tasks.  A scan leaves at most four million of them per measure
and rank, however many rows there are, and only the ones with a wanted rank reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits that are left to tell apart after each scan.
LEFT_BITS = (42, 21, 0)

#: The least number with an exponent of its own; smaller ones are multiples of 2^-1074.
LEAST_NORMAL = 2.0 ** -1022


def ordered_bits(v: Column) -> Column:
    """The bits of a double as an integer that sorts like it; NaN comes last."""
    size = F.abs(v)
    guess = F.greatest(F.least(F.floor(F.log2(size)), F.lit(1023)), F.lit(-1022)).cast("int")
    # The logarithm may round over a power of two.
    power = (F.when(size / F.pow(F.lit(2.0), guess) < 1, guess - 1)
             .when(size / F.pow(F.lit(2.0), guess) >= 2, guess + 1).otherwise(guess))
    fraction = ((size / F.pow(F.lit(2.0), power) - 1) * 2.0 ** 52).cast("long")
    normal = F.shiftleft((power + 1023).cast("long"), 52) + fraction
    bits = (F.when(F.isnan(v), F.lit((1 << 63) - 1)).when(size == math.inf, F.lit(2047 << 52))
            .when(size < LEAST_NORMAL, (size * 2.0 ** 537 * 2.0 ** 537).cast("long")).otherwise(normal))
    return F.when(v < 0, -bits).otherwise(bits)


def values_at_ranks(values: DataFrame, ranks_for: Callable[[int], Sequence[int]]
                    ) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Exact values at zero-based ranks of each measure's ascending order.

    ``values`` has columns ``measure`` (string) and ``v`` (double, no NULLs).
    ``ranks_for(n)`` lists the ranks wanted for a measure with ``n`` values.
    Returns the counts per measure and ``{measure: {rank: value}}``.
    """
    spark = values.sparkSession
    rows = values.select("measure", "v", ordered_bits(F.col("v")).alias("bits"), F.lit(0).cast("long").alias("place"))
    counts, found, wanted = {}, {}, []
    before = Window.partitionBy("measure", "place").orderBy("next")
    for scan, left in enumerate(LEFT_BITS):
        tally = rows.groupBy("measure", "place", F.shiftright("bits", left).alias("next")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
        if scan == 0:
            tally = tally.persist()
            counts = {r["measure"]: int(r["n"]) for r in tally.groupBy("measure").agg(F.sum("n").alias("n")).collect()}
            wanted = [(m, 0, r, r) for m, n in counts.items() for r in sorted(set(ranks_for(n))) if 0 <= r < n]
        if not wanted:
            break
        # One row per wanted rank: the rank among the values at its place, and in the measure.
        ranks = spark.createDataFrame(wanted, "measure STRING, place BIGINT, here BIGINT, rank BIGINT")
        hits = (tally.withColumn("upto", F.sum("n").over(before)).join(F.broadcast(ranks), ["measure", "place"])
                .where("here < upto AND here >= upto - n")
                .select("measure", "rank", "next", (F.col("here") - F.col("upto") + F.col("n")).alias("here"), "least", "most").collect())
        if scan == 0:
            tally.unpersist()
        for r in hits:
            if left == 0 or r["least"] == r["most"]:
                found.setdefault(r["measure"], {})[int(r["rank"])] = float(r["least"])
        wanted = [(r["measure"], r["next"], r["here"], r["rank"]) for r in hits if r["rank"] not in found.get(r["measure"], {})]
        if not wanted:
            break
        places = spark.createDataFrame(sorted({w[:2] for w in wanted}), "measure STRING, place BIGINT")
        rows = rows.withColumn("place", F.shiftright("bits", left)).join(F.broadcast(places), ["measure", "place"])
    return counts, found


def interpolated_percentiles(values: DataFrame, probs: Sequence[float]
                             ) -> dict[str, dict[float, float | None]]:
    """Linear-interpolated percentiles per measure: with h = (n - 1) p, the value
    x[floor h] plus the fraction of h times the step to x[floor h + 1].  Measures
    without values are absent."""
    def ranks(n: int) -> list[int]:
        out = []
        for p in probs:
            h = (n - 1) * p
            out += [math.floor(h), min(n - 1, math.floor(h) + 1)]
        return out

    counts, exact = values_at_ranks(values, ranks)
    result: dict[str, dict[float, float | None]] = {}
    for m, at in exact.items():
        n = counts[m]
        result[m] = {}
        for p in probs:
            h = (n - 1) * p
            lo = math.floor(h)
            hi = min(n - 1, lo + 1)
            frac = h - lo
            x_lo, x_hi = at[lo], at[hi]
            result[m][p] = x_lo if frac == 0 else x_lo + frac * (x_hi - x_lo)
    return result


def equal_count_edges(values: DataFrame, bins: int) -> dict[str, list[float]]:
    """Edges x[floor(n i / bins)] for i = 0 .. bins - 1 (integer arithmetic), then
    positive infinity, per measure with values."""
    counts, exact = values_at_ranks(values, lambda n: [n * i // bins for i in range(bins)])
    return {m: [at[counts[m] * i // bins] for i in range(bins)] + [math.inf]
            for m, at in exact.items()}


def long_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot ``measures`` into (measure, v DOUBLE) rows, dropping NULLs."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for m in measures])).alias("kv"))
    return stacked.select("kv.measure", "kv.v").where(F.col("v").isNotNull())
