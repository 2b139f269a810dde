"""Cohorts, percentile trims, histograms and quantile heatmaps of the movie catalog.

Bounds and edges are small per-measure scalars; once resolved exactly (see
``quantiles``) they enter the plans as literals, so the filters that use them are
pushed into the Parquet scan and the binning stays in generated code.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.formats import budget_edge_label, popularity_edge_label, round_binary, vote_edge_label
from reelhouse.operators.dashboard import non_adult
from reelhouse.operators.quantiles import equal_count_edges, interpolated_percentiles, long_measures

BOUND_MEASURES = ["budget", "revenue", "popularity", "vote_average", "vote_count"]
EDGE_MEASURES = ["popularity", "vote_average", "budget"]
HEATMAP_BINS = 8
HIST_BINS = 50


def budget_cohort(movies: DataFrame) -> DataFrame:
    """Non-adult feature films of 2015-2024 with a real budget, popularity and votes."""
    return non_adult(movies).where(
        (F.col("budget") > 10000) & (F.col("popularity") > 0) & (F.col("vote_average") > 0)
        & (F.col("runtime") > 40) & (F.col("release_date") >= F.lit(dt.date(2015, 1, 1)))
        & (F.col("release_date") < F.lit(dt.date(2025, 1, 1))))


def revenue_cohort(movies: DataFrame) -> DataFrame:
    return budget_cohort(movies).where(F.col("revenue") > 10000)


def percentile_bounds(movies: DataFrame, measures: Sequence[str] = BOUND_MEASURES
                      ) -> dict[str, tuple[float | None, float | None]]:
    """Exact interpolated 1st and 99th percentiles of each measure over non-adult rows
    where that measure is positive."""
    values = long_measures(non_adult(movies), measures).where(F.col("v") > 0)
    found = interpolated_percentiles(values, [0.01, 0.99])
    return {m: (found.get(m, {}).get(0.01), found.get(m, {}).get(0.99)) for m in measures}


def trim(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` lies within its own interpolated 1st-99th percentile."""
    values = df.select(F.lit(column).alias("measure"), F.col(column).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())
    found = interpolated_percentiles(values, [0.01, 0.99]).get(column)
    if not found:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(F.lit(found[0.01]), F.lit(found[0.99])))


def heatmap_sample(movies: DataFrame, as_of: dt.date,
                   bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Established non-adult movies whose five measures lie inside the catalog-wide
    bounds (computed over the whole table, not this subset)."""
    cond = ((F.col("adult") == F.lit(False)) & (F.col("budget") > 0) & (F.col("revenue") > 0)
            & (F.col("popularity") > 0) & (F.col("vote_average") > 0) & (F.col("vote_count") >= 100)
            & (F.year("release_date") <= as_of.year))
    for m, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.col(m).between(F.lit(lo), F.lit(hi))
    return movies.where(cond).select("id", "popularity", "vote_average", "budget", "revenue")


def quantile_edges(sample: DataFrame, measures: Sequence[str] = EDGE_MEASURES,
                   bins: int = HEATMAP_BINS) -> dict[str, list[float]]:
    return equal_count_edges(long_measures(sample, measures), bins)


def edges_frame(spark, edges: dict[str, list[float]]) -> DataFrame:
    rows = [(m, i, float(e)) for m, es in edges.items() for i, e in enumerate(es)]
    return spark.createDataFrame(rows, "measure STRING, i INT, edge DOUBLE")


def assign_bin(value: F.Column, edges: Sequence[float]) -> F.Column:
    """First bin i with edge i <= v < edge i+1, else the last bin."""
    last = len(edges) - 2
    expr = None
    for i in range(len(edges) - 1):
        hit = (value >= F.lit(edges[i])) & (value < F.lit(edges[i + 1]))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr.otherwise(F.lit(last))


LABEL_STYLES = {"popularity": popularity_edge_label, "vote_average": vote_edge_label, "budget": budget_edge_label}


def bin_labels(spark: SparkSession, edges: Sequence[float], measure: str) -> list[str]:
    """'lo-hi' per bin, and 'lo+' for one without an upper edge."""
    style = LABEL_STYLES[measure]
    bins = [F.concat(style(F.lit(float(lo))), F.lit("+") if math.isinf(hi) else F.concat(F.lit("-"), style(F.lit(float(hi)))))
            for lo, hi in zip(edges, edges[1:])]
    return list(spark.range(1).select(*[b.alias(f"bin{i}") for i, b in enumerate(bins)]).first())


def heatmap(sample: DataFrame, edges: dict[str, list[float]], y_measure: str, x_measure: str,
            value: F.Column, decimals: int) -> DataFrame:
    """Mean of ``value`` per (y bin, x bin), all cells present, empty ones NULL."""
    spark = sample.sparkSession
    if y_measure not in edges or x_measure not in edges:
        return spark.createDataFrame(
            [], "y_bin INT, x_bin INT, y_label STRING, x_label STRING, value DOUBLE")
    ye, xe = edges[y_measure], edges[x_measure]
    n_y, n_x = len(ye) - 1, len(xe) - 1
    cells = (sample.select(assign_bin(F.col(y_measure), ye).alias("y_bin"),
                           assign_bin(F.col(x_measure), xe).alias("x_bin"), value.alias("val"))
             .groupBy("y_bin", "x_bin").agg(F.avg("val").alias("mean")))
    y_labels, x_labels = (bin_labels(sample.sparkSession, e, m) for e, m in ((ye, y_measure), (xe, x_measure)))
    grid = spark.range(n_y * n_x).select(
        (F.col("id") / n_x).cast("int").alias("y_bin"), (F.col("id") % n_x).cast("int").alias("x_bin"))
    return (grid.join(cells, ["y_bin", "x_bin"], "left")
            .select("y_bin", "x_bin",
                    F.element_at(F.array(*[F.lit(s) for s in y_labels]), F.col("y_bin") + 1).alias("y_label"),
                    F.element_at(F.array(*[F.lit(s) for s in x_labels]), F.col("x_bin") + 1).alias("x_label"),
                    round_binary(F.col("mean"), decimals).alias("value"))
            .orderBy("y_bin", "x_bin"))


def log10_or_zero(c: F.Column) -> F.Column:
    return F.when(c > 0, F.log10(c)).otherwise(F.lit(0.0))


def heatmap_range(cells: DataFrame) -> DataFrame:
    """Least and greatest filled cell; 4 and 9 when none is filled."""
    return cells.agg(F.coalesce(F.min("value"), F.lit(4.0)).alias("zmin"),
                     F.coalesce(F.max("value"), F.lit(9.0)).alias("zmax"))


def histogram(df: DataFrame, x: F.Column, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram over [least x, greatest x]; the greatest falls in the last
    bin; all bins listed; one bin when all x are equal; none for empty input."""
    spark = df.sparkSession
    xs = df.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = xs.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).first()
    schema = "bin INT, lower DOUBLE, upper DOUBLE, count BIGINT"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        return spark.createDataFrame([(1, lo, hi, int(stats["n"]))], schema)
    w = (hi - lo) / bins
    guess = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    # Settle the guess against the bin's own edges lo + (b - 1) w and lo + b w.

    def lower_of(b: F.Column) -> F.Column:
        return F.lit(lo) + (b - 1).cast("double") * F.lit(w)

    adjusted = (F.when(F.col("x") < lower_of(F.col("b")), F.col("b") - 1)
                .when(F.col("x") >= lower_of(F.col("b") + 1), F.col("b") + 1)
                .otherwise(F.col("b")))
    counted = (xs.select("x", guess.alias("b")).select(F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)).alias("bin"))
               .groupBy("bin").agg(F.count("*").alias("count")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counted, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))
