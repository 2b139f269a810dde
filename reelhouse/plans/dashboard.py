"""The dashboard's figures: headline row, yearly top five, heatmaps."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import analytics as A
from reelhouse.operators import dashboard as D
from reelhouse.plans import AS_OF
from reelhouse.sources.catalog import Catalog


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).read("movies")


def release_counts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Total movies and movies released since the day before ``as_of``."""
    return D.release_counts(_movies(spark, root), as_of)


def peak_year(spark: SparkSession, root: str) -> DataFrame:
    """The release year with the most dated non-adult movies."""
    return D.peak_year(_movies(spark, root)).select(F.col("year").cast("int"), F.col("count").cast("long"))


def latest_release(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The most recent non-adult release up to the current year."""
    return D.latest_release(_movies(spark, root), as_of)


def dashboard_kpis(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The headline row, present even for an empty catalog."""
    cat = Catalog(spark, root)
    return D.dashboard_kpis(cat.read("movies"), cat.read("countries"), as_of)


def top_per_year(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                 excluded_ids: Sequence[int] = D.DEFAULT_EXCLUDED_IDS) -> DataFrame:
    """Five most popular non-adult movies in each of the ten years before ``as_of``."""
    return D.top_per_year(_movies(spark, root), as_of, excluded_ids)


def year_lists(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
               excluded_ids: Sequence[int] = D.DEFAULT_EXCLUDED_IDS) -> DataFrame:
    """The yearly top five as one ranked list per year, newest year first."""
    cat = Catalog(spark, root)
    return D.year_lists(D.top_per_year(cat.read("movies"), as_of, excluded_ids), cat.read("countries"))


def country_names(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's first origin country resolved to a name."""
    cat = Catalog(spark, root)
    return D.country_names(cat.read("movies"), cat.read("countries"))


def percentile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated 1st and 99th percentiles of the five measures."""
    bounds = A.percentile_bounds(_movies(spark, root))
    return spark.createDataFrame([(m, lo, hi) for m, (lo, hi) in bounds.items()],
                                 "measure STRING, p01 DOUBLE, p99 DOUBLE")


def _sample(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    movies = _movies(spark, root)
    return A.heatmap_sample(movies, as_of, A.percentile_bounds(movies))


def heatmap_sample(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The shared heatmap sample."""
    return _sample(spark, root, as_of)


def quantile_edges(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Eight equal-count edges (plus infinity) for popularity, vote average, budget."""
    return A.edges_frame(spark, A.quantile_edges(_sample(spark, root, as_of)))


def _heatmaps(spark: SparkSession, root: str, as_of: dt.date):
    sample = _sample(spark, root, as_of)
    return sample, A.quantile_edges(sample)


def heatmap_budget(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean log10 budget per vote-average bin (y) and popularity bin (x)."""
    sample, edges = _heatmaps(spark, root, as_of)
    return A.heatmap(sample, edges, "vote_average", "popularity", A.log10_or_zero(F.col("budget")), 2)


def heatmap_vote(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean vote average per budget bin (y) and popularity bin (x)."""
    sample, edges = _heatmaps(spark, root, as_of)
    return A.heatmap(sample, edges, "budget", "popularity", F.col("vote_average"), 1)


def heatmap_revenue(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean log10 revenue per vote-average bin (y) and popularity bin (x)."""
    sample, edges = _heatmaps(spark, root, as_of)
    return A.heatmap(sample, edges, "vote_average", "popularity", A.log10_or_zero(F.col("revenue")), 2)


def heatmap_range(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Colour range of the revenue heatmap."""
    return A.heatmap_range(heatmap_revenue(spark, root, as_of))


def approx_percentile_bounds(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """1st and 99th percentiles from one ``percentile_approx`` pass; the rank error is
    at most n / accuracy (0.01 % by default), well inside 0.1 %."""
    movies = D.non_adult(_movies(spark, root))
    cols = []
    for m in A.BOUND_MEASURES:
        q = F.percentile_approx(F.when(F.col(m) > 0, F.col(m).cast("double")), [0.01, 0.99], accuracy)
        cols.append(q.alias(m))
    row = movies.agg(*cols)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m)[0].alias("p01"), F.col(m)[1].alias("p99"))
        for m in A.BOUND_MEASURES])).alias("r"))
    return stacked.select("r.measure", F.col("r.p01").cast("double").alias("p01"),
                          F.col("r.p99").cast("double").alias("p99"))


def approx_quantile_edges(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          accuracy: int = 10_000) -> DataFrame:
    """Equal-count edges from ``percentile_approx``; edge 0 is the exact minimum."""
    sample = _sample(spark, root, as_of)
    probs = [i / A.HEATMAP_BINS for i in range(1, A.HEATMAP_BINS)]
    values = A.long_measures(sample, A.EDGE_MEASURES)
    per = values.groupBy("measure").agg(F.min("v").alias("lo"),
                                        F.percentile_approx("v", probs, accuracy).alias("qs"))
    edges = per.select("measure", F.posexplode(F.concat(
        F.array(F.col("lo")), F.col("qs"), F.array(F.lit(float("inf"))))).alias("i", "edge"))
    return edges.select("measure", F.col("i").cast("int"), F.col("edge").cast("double")).orderBy("measure", "i")


def _grid_json(cells: list) -> dict:
    ys = sorted({(r["y_bin"], r["y_label"]) for r in cells})
    xs = sorted({(r["x_bin"], r["x_label"]) for r in cells})
    z = [[None] * len(xs) for _ in ys]
    for r in cells:
        z[r["y_bin"]][r["x_bin"]] = r["value"]
    return {"z": z, "x": [x[1] for x in xs], "y": [y[1] for y in ys]}


def dashboard_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Everything the dashboard shows, computed once over one shared sample.

    One row per section: the headline row, the yearly lists, three heatmaps as
    {z, x, y} grids and the revenue colour range, each as JSON text.  Only the
    bounded results (one row, ten years of five, 3 x 64 cells) reach the driver.
    """
    cat = Catalog(spark, root)
    movies, countries = cat.read("movies"), cat.read("countries")
    kpis = D.dashboard_kpis(movies, countries, as_of).first().asDict()
    lists = [r.asDict(recursive=True) for r in
             D.year_lists(D.top_per_year(movies, as_of), countries).collect()]
    sample = A.heatmap_sample(movies, as_of, A.percentile_bounds(movies)).persist()
    edges = A.quantile_edges(sample)
    grids = {
        "heatmap_budget": A.heatmap(sample, edges, "vote_average", "popularity",
                                    A.log10_or_zero(F.col("budget")), 2),
        "heatmap_vote": A.heatmap(sample, edges, "budget", "popularity", F.col("vote_average"), 1),
        "heatmap_revenue": A.heatmap(sample, edges, "vote_average", "popularity",
                                     A.log10_or_zero(F.col("revenue")), 2),
    }
    sections = [("kpis", json.dumps(kpis, default=str)), ("year_lists", json.dumps(lists, default=str))]
    revenue_cells = None
    for name, grid in grids.items():
        cells = grid.collect()
        if name == "heatmap_revenue":
            revenue_cells = [r["value"] for r in cells if r["value"] is not None]
        sections.append((name, json.dumps(_grid_json(cells))))
    zmin = min(revenue_cells) if revenue_cells else 4.0
    zmax = max(revenue_cells) if revenue_cells else 9.0
    sections.append(("heatmap_range", json.dumps({"zmin": zmin, "zmax": zmax})))
    sample.unpersist()
    return spark.createDataFrame(sections, "section STRING, content STRING")
