"""Profiling queries over the stored tables: dates, nulls, duplicates, integer ranges,
credit coverage, lookups, progress and audit freshness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import quality as Q
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.responses import latest_responses
from reelhouse.sources.schemas import CREDIT_CATALOG, CREDIT_PARENTS, STORED_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def invalid_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Twenty legacy movies (smallest ids) whose release date text is invalid."""
    return Q.invalid_date_rows(Catalog(spark, root).read("legacy_movies"))


def date_health(spark: SparkSession, root: str, table: str = "legacy_movies",
                column: str = "release_date") -> DataFrame:
    """Invalid, invalid non-empty, empty and NULL date texts of a text column."""
    return Q.date_health(Catalog(spark, root).read(table), column)


def invalid_date_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct invalid release date text with length, count and share."""
    return Q.invalid_date_values(Catalog(spark, root).read("legacy_movies"))


def invalid_date_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Invalid release date texts grouped into six pattern classes."""
    return Q.invalid_date_patterns(Catalog(spark, root).read("legacy_movies"))


def top_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent invalid texts left after '' is cleaned."""
    return Q.top_invalid_dates(Catalog(spark, root).read("legacy_movies"))


def conversion_stats(spark: SparkSession, root: str, table: str = "tv_shows",
                     column: str = "last_air_date") -> DataFrame:
    """Rows, non-null texts and convertible texts before a retype to DATE."""
    return Q.conversion_stats(Catalog(spark, root).read(table), column)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column of the catalog and credit tables, nonzero only."""
    cat = Catalog(spark, root)
    names = ["movies", "tv_shows", "movie_cast", "movie_crew", "tv_show_cast", "tv_show_crew"]
    return _union([Q.null_profile(cat.read(n), n) for n in names])


def _credit_key(table: str) -> list[str]:
    return [CREDIT_PARENTS[table], "person_id", "credit_id"]


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per credit table, credit keys held by more than one row."""
    cat = Catalog(spark, root)
    return _union([Q.duplicate_groups(cat.read(t), _credit_key(t))
                   .select(F.lit(t).alias("table_name"), "duplicate_groups", "rows")
                   for t in CREDIT_PARENTS])


def duplicate_excess(spark: SparkSession, root: str) -> DataFrame:
    """Per credit table, rows repeating another row's content (timestamps aside)."""
    cat = Catalog(spark, root)
    return _union([Q.duplicate_excess(cat.read(t)).select(F.lit(t).alias("table_name"), "*")
                   for t in CREDIT_PARENTS])


def approx_distinct_credit_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct credit keys per table (NULL parts kept inside a
    struct, so they count as values), with the exact row count."""
    cat = Catalog(spark, root)
    frames = []
    for t in CREDIT_PARENTS:
        df = cat.read(t)
        frames.append(df.agg(F.approx_count_distinct(F.struct(*_credit_key(t)), rsd).alias("distinct_keys"),
                             F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "*"))
    return _union(frames)


def integer_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per column of every stored table: type, range and whether it needs BIGINT."""
    cat = Catalog(spark, root)
    return _union([Q.integer_range_scan(cat.read(t), t) for t in STORED_TABLES if cat.has(t)])


def missing_credits(spark: SparkSession, root: str) -> DataFrame:
    """Per credit table, catalog ids with no credit row.  Credit parents are reduced
    to distinct ids before the anti join, so a movie with a vast listing costs no
    more than any other."""
    cat = Catalog(spark, root)
    frames = []
    for t, parent in CREDIT_PARENTS.items():
        have = cat.read(t).select(F.col(parent).alias("id")).distinct()
        ids = cat.read(CREDIT_CATALOG[t]).select("id")
        frames.append(ids.join(have, "id", "left_anti").select(F.lit(t).alias("credit_table"), "id"))
    return _union(frames)


def pending_details(spark: SparkSession, root: str) -> DataFrame:
    """Movies without a title and shows without a name."""
    cat = Catalog(spark, root)
    movies = cat.read("movies").where(F.col("title").isNull() | (F.col("title") == ""))
    shows = cat.read("tv_shows").where(F.col("name").isNull() | (F.col("name") == ""))
    return movies.select(F.lit("movie").alias("entity"), "id").unionByName(
        shows.select(F.lit("tv").alias("entity"), "id"))


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Shows whose cast rows miss a credit id, character, order or cast id."""
    cast = Catalog(spark, root).read("tv_show_cast")
    gap = (F.col("credit_id").isNull() | F.col("character").isNull()
           | F.col("cast_order").isNull() | F.col("cast_id").isNull())
    return cast.where(gap).select("tv_id").distinct()


def credit_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One health row per credit table: duplicates, orphans, NULL credit ids and
    catalog coverage."""
    cat = Catalog(spark, root)
    frames = []
    for t, parent in CREDIT_PARENTS.items():
        credits = cat.read(t)
        ids = cat.read(CREDIT_CATALOG[t]).select(F.col("id").alias(parent))
        # Per parent: rows and NULL credit ids, combined map-side; then the parent
        # summary (bounded by the catalog size) meets the catalog once.
        per_parent = credits.groupBy(parent).agg(F.count("*").alias("n"),
                                                 F.count_if(F.col("credit_id").isNull()).alias("nulls"))
        known = ids.withColumn("known", F.lit(True))
        joined = per_parent.join(known, parent, "full_outer")
        side = joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_credit_ids"),
            F.count_if(F.col("known") & F.col("n").isNotNull()).alias("parents_covered"),
            F.count_if(F.col("known") & F.col("n").isNull()).alias("parents_missing"))
        dup = Q.duplicate_groups(credits, _credit_key(t)).select("duplicate_groups")
        exc = Q.duplicate_excess(credits).select("excess")
        row = side.first().asDict() | dup.first().asDict() | exc.first().asDict()
        frames.append((t, row["rows"], row["duplicate_groups"], row["excess"], row["orphan_rows"],
                       row["null_credit_ids"], row["parents_covered"], row["parents_missing"]))
    return spark.createDataFrame(frames, "table_name STRING, rows BIGINT, duplicate_groups BIGINT, "
                                         "excess BIGINT, orphan_rows BIGINT, null_credit_ids BIGINT, "
                                         "parents_covered BIGINT, parents_missing BIGINT")


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and final status: keys, rows and attempts spent."""
    responses = Catalog(spark, root).read("api_responses")
    key = ["endpoint", "id", "season_number"]
    per_key = responses.groupBy(*key).agg(
        F.max_by("status", F.struct("fetched_at", (F.col("status") == 200), "payload")).alias("status"),
        F.count("*").alias("rows"), F.sum("attempts").alias("attempts"))
    return per_key.groupBy("endpoint", "status").agg(
        F.count("*").alias("keys"), F.sum("rows").cast("long").alias("rows"),
        F.sum("attempts").cast("long").alias("attempts"))


def skipped_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest response gave no usable payload."""
    latest = latest_responses(Catalog(spark, root).read("api_responses"))
    bad = (F.col("status") != 200) | F.col("payload").isNull()
    return latest.where(bad).select("endpoint", "id", "season_number", "status", "attempts", "fetched_at")


def progress_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current state per (step, id) of the fetch ledger."""
    ledger = Catalog(spark, root).read("fetch_ledger")
    return ledger.groupBy("step", "id").agg(
        F.max(F.struct("recorded_at", "status"))["status"].alias("status"),
        F.min("recorded_at").alias("first_recorded"), F.max("recorded_at").alias("last_recorded"),
        F.count_distinct("recorded_at").alias("attempts"))


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """How often and how recently each table was refreshed, from the audit log."""
    log = Catalog(spark, root).read("last_updates")
    return log.groupBy("table_name").agg(
        F.count_distinct("last_run").alias("runs"), F.min("last_run").alias("first_run"),
        F.max("last_run").alias("last_run"), F.count_distinct(F.to_date("last_run")).alias("days_with_run"))
