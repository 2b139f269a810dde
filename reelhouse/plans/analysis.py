"""The analysis notebook's figures: cohorts and trimmed histograms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import analytics as A
from reelhouse.plans import AS_OF
from reelhouse.sources.catalog import Catalog


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).read("movies")


def budget_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Non-adult 2015-2024 films with a real budget, popularity and votes."""
    return A.budget_cohort(_movies(spark, root)).select(
        "id", "title", "budget", "popularity", "vote_average", "vote_count")


def revenue_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The budget cohort with revenue above ten thousand."""
    return A.revenue_cohort(_movies(spark, root)).select("id", "title", "revenue")


def _vote_trimmed(movies: DataFrame) -> DataFrame:
    return A.trim(A.budget_cohort(movies), "vote_count")


def hist_budget(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of log10 budget over the vote-count-trimmed budget cohort."""
    return A.histogram(_vote_trimmed(_movies(spark, root)), F.log10("budget"))


def hist_popularity(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of log10 popularity over the same rows."""
    return A.histogram(_vote_trimmed(_movies(spark, root)), F.log10("popularity"))


def hist_vote(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of vote average, trimmed on vote count then vote average."""
    rows = A.trim(_vote_trimmed(_movies(spark, root)), "vote_average")
    return A.histogram(rows, F.col("vote_average"))


def hist_revenue(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of log10 revenue over the revenue cohort trimmed on revenue."""
    rows = A.trim(A.revenue_cohort(_movies(spark, root)), "revenue")
    return A.histogram(rows, F.log10("revenue"))


def analysis_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The notebook's whole run: both cohorts, four histograms and three heatmaps,
    the heatmaps sharing one sample.  One row per figure: section, the number of
    input rows behind it, and the figure's bins or cells as JSON text."""
    movies = _movies(spark, root)
    out = []
    budget = A.budget_cohort(movies)
    revenue = A.revenue_cohort(movies)
    out.append(("budget_cohort", budget.count(), "[]"))
    out.append(("revenue_cohort", revenue.count(), "[]"))
    voted = A.trim(budget, "vote_count").persist()
    figures = {
        "hist_budget": (voted, F.log10("budget")),
        "hist_popularity": (voted, F.log10("popularity")),
        "hist_vote": (A.trim(voted, "vote_average"), F.col("vote_average")),
        "hist_revenue": (A.trim(revenue, "revenue"), F.log10("revenue")),
    }
    for name, (rows, x) in figures.items():
        bins = [r.asDict() for r in A.histogram(rows, x).collect()]
        out.append((name, sum(b["count"] for b in bins), json.dumps(bins)))
    voted.unpersist()
    sample = A.heatmap_sample(movies, as_of, A.percentile_bounds(movies)).persist()
    edges = A.quantile_edges(sample)
    n = sample.count()
    grids = {
        "heatmap_budget": ("vote_average", A.log10_or_zero(F.col("budget")), 2),
        "heatmap_vote": ("budget", F.col("vote_average"), 1),
        "heatmap_revenue": ("vote_average", A.log10_or_zero(F.col("revenue")), 2),
    }
    for name, (y, value, decimals) in grids.items():
        cells = [r.asDict() for r in A.heatmap(sample, edges, y, "popularity", value, decimals).collect()]
        out.append((name, n, json.dumps(cells)))
    sample.unpersist()
    return spark.createDataFrame(out, "section STRING, rows BIGINT, content STRING")
