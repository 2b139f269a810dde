"""Catalog jobs: each returns what it produced, read back from the tables it wrote.

A job writes to the folder ``work``.  Given the same folder again, it goes on from the
tables, ledger and reports of earlier runs there; without one it takes a fresh folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import merge as M
from reelhouse.operators import payloads as P
from reelhouse.operators import quality as Q
from reelhouse.plans import AS_OF, RUN_TS
from reelhouse.plans import refresh as R
from reelhouse.plans.refresh import open_catalog
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.exports import (CATALOG_OF_EXPORT, ENTITY_OF_EXPORT, EXPORT_TYPES, choose_exports,
                                       export_ids as parse_export_ids, latest_exports)
from reelhouse.sources.fetch import Fetcher
from reelhouse.sources.responses import latest_responses
from reelhouse.sources.schemas import CORE_TABLES, CREDIT_PARENTS, columns_of

# ----- exports and worklists ----------------------------------------------------------------


def latest_export(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per export type, the newest export within the three days up to ``as_of``."""
    lines = Catalog(spark, root).read("export_lines")
    choose_exports(lines, as_of)  # fails when a type has no export in the window
    return latest_exports(lines, as_of).select("export_type", "file_name", "export_date")


def export_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per landed export file, unusable lines skipped."""
    return parse_export_ids(Catalog(spark, root).read("export_lines"))


def new_ids(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Ids of the newest exports that the catalog does not hold yet."""
    cat = Catalog(spark, root)
    lines = cat.read("export_lines")
    chosen = choose_exports(lines, as_of)
    frames = []
    for kind in EXPORT_TYPES:
        listed = parse_export_ids(lines.where(F.col("file_name") == chosen[kind])).select("id").distinct()
        have = cat.read(CATALOG_OF_EXPORT[kind]).select("id")
        frames.append(listed.join(have, "id", "left_anti").select(F.lit(ENTITY_OF_EXPORT[kind]).alias("entity"), "id"))
    return frames[0].unionByName(frames[1])


def sample_ids(spark: SparkSession, root: str, n: int = 100, seed: int = 0) -> DataFrame:
    """A uniform random subset of ``n`` ids of the movie details worklist."""
    return R.details_worklist(Catalog(spark, root), "movies", n, seed)


def keyed_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Land a lookup per id of the movie details worklist.

    With responses already landed, the lookup is a join: each worklist id takes its
    latest landed movie_details response (status 0 when there is none).  Live lookups
    against the service go through ``reelhouse.sources.fetch.fetch_responses``.
    """
    cat = Catalog(spark, root)
    work = R.details_worklist(cat, "movies")
    latest = latest_responses(cat.read("api_responses"), "movie_details", work)
    return work.join(latest.select("id", "status", "attempts", "payload"), "id", "left").select(
        F.lit("movie_details").alias("endpoint"), "id", F.coalesce("status", F.lit(0)).alias("status"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"), "payload")


# ----- refresh steps ---------------------------------------------------------------------------


def discover_movie_ids(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS, n: int = 0, seed: int = 0,
                       work: str | None = None) -> DataFrame:
    """Add movie ids of the newest export that the catalog lacks as stub rows."""
    cat = open_catalog(spark, root, "discover-movies", work)
    return R.discover_step(cat, "movie_ids", as_of, run_ts, n, seed)[1]


def discover_tv_ids(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    run_ts: dt.datetime = RUN_TS, n: int = 0, seed: int = 0, work: str | None = None) -> DataFrame:
    """Add show ids of the newest series export that the catalog lacks as stub rows."""
    cat = open_catalog(spark, root, "discover-tv", work)
    return R.discover_step(cat, "tv_series_ids", as_of, run_ts, n, seed)[1]


def movie_details_refresh(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                          n: int = 0, seed: int = 0, work: str | None = None) -> DataFrame:
    """Fill blank movies from their latest detail lookups; delete failed ones."""
    cat = open_catalog(spark, root, "movie-details", work)
    R.details_step(cat, "movies", run_ts, n, seed)
    return cat.read("movies")


def tv_details_refresh(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                       n: int = 0, seed: int = 0, work: str | None = None) -> DataFrame:
    """Fill blank shows from their latest detail lookups; delete failed ones."""
    cat = open_catalog(spark, root, "tv-details", work)
    R.details_step(cat, "tv_shows", run_ts, n, seed)
    return cat.read("tv_shows")


def _credits(spark, root, table, run_ts, n, seed, work, crew_limit=P.CREW_LIMIT) -> DataFrame:
    cat = open_catalog(spark, root, table.replace("_", "-"), work)
    R.credits_step(cat, table, run_ts, n, seed, crew_limit)
    return cat.read(table)


def movie_cast_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                    n: int = 0, seed: int = 0, work: str | None = None) -> DataFrame:
    """Load cast for movies without any, then deduplicate movie_cast."""
    return _credits(spark, root, "movie_cast", run_ts, n, seed, work)


def movie_crew_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                    n: int = 0, seed: int = 0, work: str | None = None,
                    crew_limit: int | None = P.CREW_LIMIT) -> DataFrame:
    """Load the first ``crew_limit`` crew (None: all) for movies without crew, then deduplicate."""
    return _credits(spark, root, "movie_crew", run_ts, n, seed, work, crew_limit)


def tv_cast_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                 n: int = 0, seed: int = 0, work: str | None = None) -> DataFrame:
    """Load latest-season cast for shows without cast, then deduplicate."""
    return _credits(spark, root, "tv_show_cast", run_ts, n, seed, work)


def tv_crew_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                 n: int = 0, seed: int = 0, work: str | None = None,
                 crew_limit: int | None = P.CREW_LIMIT) -> DataFrame:
    """Load latest-season crew, the first ``crew_limit`` (None: all), for shows without crew,
    then deduplicate."""
    return _credits(spark, root, "tv_show_crew", run_ts, n, seed, work, crew_limit)


def tv_cast_crew_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                      work: str | None = None) -> DataFrame:
    """Build the show credit table of latest-season cast in six creative departments."""
    cat = open_catalog(spark, root, "tv-cast-crew", work)
    shows = cat.replace("_worklist_tv_show_cast_crew", cat.read("tv_shows").select("id").distinct())
    _, rows = R.credit_rows(cat, "tv_show_cast_crew", shows, run_ts, P.CREATIVE_DEPARTMENTS)
    keys = ["tv_id", "person_id", "credit_id"]
    out = cat.replace("tv_show_cast_crew", M.dedup_latest(rows, keys))
    R.record_audit(cat, ["tv_show_cast_crew"], run_ts)
    return out


def cast_null_backfill(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fill NULL credit id, character, order and cast id of show cast rows from the
    latest season credits, then drop content duplicates keeping the oldest."""
    cat = open_catalog(spark, root, "cast-backfill", work)
    cast = cat.read("tv_show_cast")
    gap = (F.col("credit_id").isNull() | F.col("character").isNull()
           | F.col("cast_order").isNull() | F.col("cast_id").isNull())
    shows = cast.where(gap).select(F.col("tv_id").alias("id")).distinct()
    choice = R.season_choice(cat.read("api_responses"), shows).where(F.col("payload").isNotNull())
    patch = P.backfill_patch(choice.withColumnRenamed("id", "tv_id"),
                             shows.withColumnRenamed("id", "tv_id"))
    before = Q.duplicate_excess(cast).withColumn("stage", F.lit("before"))
    patched = M.backfill_nulls(cast, patch, ["tv_id", "person_id"],
                               ["credit_id", "character", "cast_order", "cast_id"])
    out = cat.replace("tv_show_cast", M.dedup_earliest(patched))
    after = Q.duplicate_excess(out).withColumn("stage", F.lit("after"))
    cat.replace("_backfill_report", before.unionByName(after))
    return out


def daily_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                  n: int = 0, seed: int = 0, skip_discovery: bool = False, skip_details: bool = False,
                  skip_credits: bool = False, work: str | None = None,
                  crew_limit: int | None = P.CREW_LIMIT, fetch: Fetcher | None = None) -> DataFrame:
    """The whole daily refresh; one row of counts per step that finished.

    With ``fetch``, lookups go to the metadata service; without, they are the landed ones.
    """
    cat = open_catalog(spark, root, "daily-refresh", work)
    run = R.refresh(cat, as_of, run_ts, n, seed, skip_discovery, skip_details, skip_credits, crew_limit, fetch)
    return R.results_frame(spark, run.results)


def refresh_preview(spark: SparkSession, root: str, as_of: dt.date = AS_OF, n: int = 0,
                    seed: int = 0) -> DataFrame:
    """Dry run: the number of ids each refresh step would handle; nothing is written."""
    cat = Catalog(spark, root)
    lines = cat.read("export_lines")
    chosen = choose_exports(lines, as_of)
    counts = []
    for kind, step in (("movie_ids", "discover_movie_ids"), ("tv_series_ids", "discover_tv_ids")):
        listed = parse_export_ids(lines.where(F.col("file_name") == chosen[kind])).select("id").distinct()
        fresh = listed.join(cat.read(CATALOG_OF_EXPORT[kind]).select("id"), "id", "left_anti")
        counts.append((step, fresh))
    counts.append(("movie_details_refresh", R.details_worklist(cat, "movies")))
    counts.append(("tv_details_refresh", R.details_worklist(cat, "tv_shows")))
    for table, spec in R.CREDIT_SPECS.items():
        counts.append((spec["contract"], R.credits_worklist(cat, table)))
    frames = [ids.agg(F.count("*").alias("ids")).select(F.lit(step).alias("step"), "ids") for step, ids in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if n > 0:
        out = out.withColumn("ids", F.least(F.col("ids"), F.lit(n)).cast("long"))
    return out


def details_backlog_drain(spark: SparkSession, root: str, n: int = 5000, run_ts: dt.datetime = RUN_TS,
                          seed: int = 0, work: str | None = None) -> DataFrame:
    """Work off the whole movie details backlog in rounds of at most ``n`` ids (0: in one).

    The backlog is stored before the first round, so every id of it is looked up even when
    another id's payload has filled its entry meanwhile.  Each round takes ids that the
    ledger lacks, so a stopped drain goes on from its last finished round.
    """
    cat = open_catalog(spark, root, "backlog-drain", work)
    step = R.DETAIL_SPECS["movies"]["step"]

    def left() -> DataFrame:
        return M.worklist_minus_ledger(cat.read("_backlog"), cat.read("fetch_ledger"), step)

    if not cat.has("_backlog") or left().isEmpty():
        cat.replace("_backlog", R.details_worklist(cat, "movies"))
    rounds, remaining = [], left().count()
    while remaining > 0:
        r = len(rounds) + 1
        done = R.details_step(cat, "movies", run_ts, ids=M.sample_ids(left(), n, seed + r)).candidates
        if not done:  # what remained were repeats of ids that an earlier round looked up
            break
        remaining -= done
        rounds.append((r, done, remaining))
    return spark.createDataFrame(rounds, "round INT, candidates BIGINT, remaining BIGINT")


def purge_dead_ids(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Delete movies whose latest detail lookup failed; credit rows stay."""
    cat = open_catalog(spark, root, "purge", work)
    latest = latest_responses(cat.read("api_responses"), "movie_details")
    dead = latest.where(F.col("status") != 200).select("id")
    out = cat.change("movies", dead, lambda rows: M.remove_ids(rows, dead))
    return out.select("id", "title", "release_date", "inserted_at", "updated_at")


def credit_dedup(spark: SparkSession, root: str, table: str = "movie_cast", work: str | None = None,
                 preview: bool = False) -> DataFrame:
    """Keep per credit key the most recently inserted row and return the table.

    The rows removed are recorded in the ``_dedup_report`` table of ``work``.  A preview
    writes nothing and returns ``table_name, removed``.
    """
    report = "table_name STRING, removed BIGINT"
    if preview:
        cat = Catalog(spark, root, work)
        return spark.createDataFrame([(table, R.repeated_credits(cat, table))], report)
    cat = open_catalog(spark, root, "credit-dedup", work)
    removed = R.dedup_credit_table(cat, table)
    cat.append("_dedup_report", spark.createDataFrame([(table, removed)], report))
    return cat.read(table)


def audit_append(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                 names: Sequence[str] = ("movies", "tv_shows", "movies_info", "tv_shows_info", "movie_cast",
                                         "movie_crew", "tv_show_cast", "tv_show_crew"),
                 work: str | None = None) -> DataFrame:
    """Append one audit row per finished step to the last-updates log."""
    cat = open_catalog(spark, root, "audit", work)
    R.record_audit(cat, list(names), run_ts)
    return cat.read("last_updates")


def ensure_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Create the seven catalog tables when absent; report each one afterwards."""
    cat = open_catalog(spark, root, "ensure", work)
    made = R.ensure_tables(cat, CORE_TABLES)
    rows = []
    for name, existed in made:
        df = cat.read(name)
        rows.append((name, existed, len(df.columns), df.count()))
    return spark.createDataFrame(rows, "table_name STRING, existed BOOLEAN, columns INT, rows BIGINT")


# ----- date and type repair -------------------------------------------------------------------


def clean_release_dates(spark: SparkSession, root: str, all_invalid: bool = False,
                        work: str | None = None) -> DataFrame:
    """'' release dates become NULL (and every invalid one with ``all_invalid``)."""
    cat = open_catalog(spark, root, "clean-dates", work)
    out = cat.replace("legacy_movies", Q.clean_dates(cat.read("legacy_movies"), "release_date", all_invalid))
    report = Q.date_health(out, "release_date")
    cat.replace("_clean_dates_report", report)
    cat.replace("_clean_dates_top_invalid", Q.top_invalid_dates(out))
    return out


def convert_date_column(spark: SparkSession, root: str, table: str = "tv_shows",
                        column: str = "last_air_date", work: str | None = None) -> DataFrame:
    """All-or-nothing retype of a text date column to DATE."""
    cat = open_catalog(spark, root, "convert-date", work)
    converted, ok = Q.convert_date_column(cat.read(table), column)
    out = cat.replace(table, converted)
    cols = ["id", column] + ([] if ok else [f"{column}_new"])
    return out.select(*cols)


def widen_integer_columns(spark: SparkSession, root: str, table: str = "movies",
                          work: str | None = None) -> DataFrame:
    """Rewrite a table with its flagged columns and id widened to BIGINT."""
    cat = open_catalog(spark, root, "widen", work)
    df = cat.read(table)
    scan = Q.integer_range_scan(df, table).where("needs_widening").select("column_name").collect()
    widened = Q.widen_integers(df, [r["column_name"] for r in scan])
    before = df.count()
    out = cat.replace(table, widened)
    if out.count() != before:
        raise RuntimeError(f"row count changed while widening {table}")
    return out.select("id", "budget", "revenue", "runtime", "vote_count", "popularity")
