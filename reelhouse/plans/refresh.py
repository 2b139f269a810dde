"""The daily refresh and its steps: discovery, details, credits, backfill.

Each step reads the catalog as the steps before it left it, writes the tables it
changes as new versions, then appends its fetch-ledger rows (after the data, so an
id is only marked done once its result is stored) and one audit row.  A stopped run
is resumed by running it again on the same work folder: ids already in the ledger are
not looked up again.

Lookups are the landed ``api_responses``; each worklist id takes its key's latest
response.  A whole refresh first brings the table of latest responses up to date, and its
steps read that one.  Given a function that calls the metadata service, a step first looks its
worklist up there and lands the responses.  Worklists are written out before use, which fixes a sampled worklist and
cuts the lineage between steps.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.formats import iso_utc
from reelhouse.operators import merge as M
from reelhouse.operators import payloads as P
from reelhouse.operators import quality as Q
from reelhouse.plans import AS_OF, RUN_TS
from reelhouse.session import new_work_dir
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.exports import CATALOG_OF_EXPORT, choose_exports, export_ids
from reelhouse.sources.fetch import Fetcher, land_lookups
from reelhouse.sources.lookups import lookups, take_deliveries
from reelhouse.sources.responses import latest_responses, ok_payloads
from reelhouse.sources.schemas import CORE_TABLES, CREDIT_PARENTS, SCHEMAS, columns_of

LOG = logging.getLogger(__name__)


@dataclass
class StepResult:
    step: str
    candidates: int
    succeeded: int
    skipped: int
    rows_written: int
    duplicates_removed: int = 0


STEP_RESULT_SCHEMA = "step STRING, candidates BIGINT, succeeded BIGINT, skipped BIGINT, rows_written BIGINT"


def open_catalog(spark: SparkSession, root: str, label: str, work: str | None = None) -> Catalog:
    """A catalog reading ``root`` and writing to ``work``.

    A job given the work folder of earlier runs goes on from the tables they left; without
    one it writes to a fresh folder under the checkpoint root.
    """
    return Catalog(spark, root, work or new_work_dir(spark, label))


def _ts(run_ts: dt.datetime) -> F.Column:
    return F.lit(run_ts).cast("timestamp_ntz")


# ----- bookkeeping --------------------------------------------------------------------

def audit_rows(spark: SparkSession, names: list[str], run_ts: dt.datetime) -> DataFrame:
    rows = spark.createDataFrame([(n,) for n in names], "table_name STRING")
    ts = _ts(run_ts)
    return rows.select("table_name", ts.alias("last_run"), ts.alias("inserted_at"), ts.alias("updated_at"),
                       F.concat(F.col("table_name"), F.lit("-"), iso_utc(ts)).alias("surrogate_key"))


def record_audit(cat: Catalog, names: list[str], run_ts: dt.datetime) -> None:
    cat.append("last_updates", audit_rows(cat.spark, names, run_ts))


def record_ledger(cat: Catalog, step: str, statuses: DataFrame, run_ts: dt.datetime) -> None:
    """One ledger row per worklist id with its final status (0 when nothing came)."""
    cat.append("fetch_ledger", statuses.select(F.lit(step).alias("step"), "id", F.col("status").cast("int"),
                                               _ts(run_ts).alias("recorded_at")))


def record_skipped(cat: Catalog, step: str, statuses: DataFrame, run_ts: dt.datetime) -> None:
    """The reject list: ids whose lookup failed or gave nothing usable."""
    bad = statuses.where(~F.col("usable"))
    cat.append("_skipped_ids", bad.select(F.lit(step).alias("step"), "id", F.col("status").cast("int"),
                                         _ts(run_ts).alias("recorded_at")))


def record_nulls(cat: Catalog, step: str, batch: DataFrame, run_ts: dt.datetime) -> None:
    """NULL counts per column of the rows a step applied."""
    profile = Q.null_profile(batch, step)
    cat.append("_null_reports", profile.withColumn("recorded_at", _ts(run_ts)))


def _fix_worklist(cat: Catalog, step: str, ids: DataFrame) -> DataFrame:
    return cat.replace(f"_worklist_{step}", ids.select("id"))


# ----- discovery ------------------------------------------------------------------------

def discover_step(cat: Catalog, export_type: str, as_of: dt.date, run_ts: dt.datetime,
                  n: int = 0, seed: int = 0) -> tuple[StepResult, DataFrame]:
    """Add the ids of the newest export that the catalog lacks as stub rows."""
    table = CATALOG_OF_EXPORT[export_type]
    lines = cat.read("export_lines")
    chosen = choose_exports(lines, as_of, [export_type])[export_type]
    listed = export_ids(lines.where(F.col("file_name") == chosen)).select("id").distinct()
    current = cat.read(table)
    new = M.sample_ids(listed.join(current.select("id"), "id", "left_anti"), n, seed)
    stubs = cat.append(table, M.insert_stubs(current, new, run_ts))
    inserted = stubs.count()
    record_audit(cat, [table], run_ts)
    step = "discover_movie_ids" if table == "movies" else "discover_tv_ids"
    return StepResult(step, inserted, inserted, 0, inserted), stubs.select("id", "inserted_at", "updated_at")


# ----- details ----------------------------------------------------------------------------

DETAIL_SPECS = {
    "movies": dict(step="movies_info", endpoint="movie_details", title="title",
                   contract="movie_details_refresh"),
    "tv_shows": dict(step="tv_shows_info", endpoint="tv_details", title="name",
                     contract="tv_details_refresh"),
}


def details_worklist(cat: Catalog, table: str, n: int = 0, seed: int = 0) -> DataFrame:
    spec = DETAIL_SPECS[table]
    title = F.col(spec["title"])
    pending = cat.read(table).where(title.isNull() | (title == "")).select("id")
    return M.sample_ids(M.worklist_minus_ledger(pending, cat.read("fetch_ledger"), spec["step"]), n, seed)


def _statuses(work: DataFrame, latest: DataFrame) -> DataFrame:
    usable = (F.col("status") == 200) & F.col("payload").isNotNull()
    return work.join(latest.select("id", "status", usable.alias("usable")), "id", "left").select(
        "id", F.coalesce(F.col("status"), F.lit(0)).alias("status"), F.coalesce("usable", F.lit(False)).alias("usable"))


def details_step(cat: Catalog, table: str, run_ts: dt.datetime, n: int = 0, seed: int = 0,
                 ids: DataFrame | None = None, fetch: Fetcher | None = None) -> StepResult:
    """Fill blank entries from their latest detail lookup; delete failed ones.  The entries
    are those of ``ids``, or of the worklist as it stands."""
    spec = DETAIL_SPECS[table]
    work = _fix_worklist(cat, spec["step"], details_worklist(cat, table, n, seed) if ids is None else ids)
    if fetch:
        land_lookups(cat, spec["endpoint"], work, fetch)
    # Statuses and rows both need the payloads, which are looked for among all lookups once.
    latest = cat.replace(f"_latest_{spec['step']}", latest_responses(lookups(cat), spec["endpoint"], work))
    statuses = cat.replace(f"_statuses_{spec['step']}", _statuses(work, latest))
    ok = latest.where((F.col("status") == 200) & F.col("payload").isNotNull())
    flat = P.movie_details_rows(ok) if table == "movies" else P.tv_details_rows(ok)
    attributes = [c for c in columns_of(table) if c not in ("id", "inserted_at", "updated_at")]
    # Several payloads may carry one id: the latest fetched wins.
    batch = (flat.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.max_by(F.struct(*attributes), F.struct("fetched_at", "request_id")).alias("a"))
             .select("id", *[F.col(f"a.{c}").alias(c) for c in attributes]))
    # The batch feeds the table update, the applied count and the NULL report; stored
    # once, the payloads are parsed once.
    batch = cat.replace(f"_batch_{spec['step']}", batch)
    dead = statuses.where((F.col("status") != 200) & (F.col("status") != 0))
    applied = M.rows_held(batch, cat.read(table))
    rows_written = applied.count()
    cat.change(table, batch.select("id").union(dead.select("id")),
               lambda rows: M.remove_ids(M.update_from_batch(rows, batch, attributes, run_ts), dead))
    record_nulls(cat, spec["step"], applied, run_ts)
    record_ledger(cat, spec["step"], statuses, run_ts)
    record_skipped(cat, spec["step"], statuses, run_ts)
    record_audit(cat, [spec["step"]], run_ts)
    counts = statuses.agg(F.count("*").alias("c"), F.count_if(F.col("status") == 200).alias("ok")).first()
    return StepResult(spec["contract"], counts["c"], counts["ok"], counts["c"] - counts["ok"], rows_written)


# ----- credits ---------------------------------------------------------------------------

CREDIT_SPECS = {
    "movie_cast": dict(parent="movies", contract="movie_cast_load"),
    "movie_crew": dict(parent="movies", contract="movie_crew_load"),
    "tv_show_cast": dict(parent="tv_shows", contract="tv_cast_load"),
    "tv_show_crew": dict(parent="tv_shows", contract="tv_crew_load"),
}


def credits_worklist(cat: Catalog, table: str, n: int = 0, seed: int = 0) -> DataFrame:
    parent_col = CREDIT_PARENTS[table]
    have = cat.read(table).select(F.col(parent_col).alias("id")).distinct()
    ids = cat.read(CREDIT_SPECS[table]["parent"]).select("id").join(have, "id", "left_anti")
    return M.sample_ids(M.worklist_minus_ledger(ids, cat.read("fetch_ledger"), table), n, seed)


def season_choice(responses: DataFrame, shows: DataFrame) -> DataFrame:
    """Per show in ``shows``: its final status and, when usable, the chosen season's
    credit payload.  Status is that of the season credits when a season was chosen,
    else the detail lookup's when it failed, else 0 (nothing usable)."""
    details = latest_responses(responses, "tv_details", shows)
    seasons = latest_responses(responses, "season_credits", shows)
    chosen = P.season_responses(details, seasons)
    per_show = (shows.join(details.select("id", F.col("status").alias("d_status")), "id", "left")
                .join(chosen.select(F.col("tv_id").alias("id"), F.col("season_number").alias("s_no"),
                                    F.col("status").alias("s_status"), "payload"), "id", "left"))
    status = (F.when(F.col("s_no").isNotNull(), F.coalesce(F.col("s_status"), F.lit(0)))
              .when(F.col("d_status").isNotNull() & (F.col("d_status") != 200), F.col("d_status"))
              .otherwise(F.lit(0)))
    return per_show.select("id", status.alias("status"),
                           F.when(status == 200, F.col("payload")).alias("payload"))


def credit_rows(cat: Catalog, table: str, work: DataFrame, run_ts: dt.datetime,
                departments: list[str] | None = None,
                crew_limit: int | None = P.CREW_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(statuses per worklist id, new credit rows shaped like ``table``).  Crew lists are
    read up to ``crew_limit`` members, or whole when it is None.  The responses of ``work`` are
    written out first, so both results read only those."""
    responses = lookups(cat)
    if table.startswith("movie_"):
        latest = cat.replace(f"_latest_{table}", latest_responses(responses, "movie_credits", work))
        statuses = _statuses(work, latest)
        ok = latest.where((F.col("status") == 200) & F.col("payload").isNotNull())
        rows = P.movie_cast_rows(ok) if table == "movie_cast" else P.movie_crew_rows(ok, crew_limit)
    else:
        choice = cat.replace(f"_latest_{table}", season_choice(responses, work))
        statuses = choice.select("id", "status", F.col("payload").isNotNull().alias("usable"))
        ok = choice.where(F.col("payload").isNotNull())
        field, limit = ("cast", None) if table in ("tv_show_cast", "tv_show_cast_crew") else ("crew", crew_limit)
        rows = P.season_member_rows(ok, field, limit)
        if departments:
            rows = rows.where(F.col("known_for_department").isin(departments))
    ts = _ts(run_ts)
    shaped = rows.withColumn("inserted_at", ts).withColumn("updated_at", ts)
    return statuses, shaped.select(*columns_of(table))


def _credit_key(table: str) -> list[str]:
    return [CREDIT_PARENTS.get(table, "tv_id"), "person_id", "credit_id"]


def _excess(repeated: DataFrame) -> int:
    return repeated.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("n")).first()["n"]


def repeated_credits(cat: Catalog, table: str) -> int:
    """Rows of ``table`` beyond one per credit key."""
    return _excess(M.repeated_keys(cat.read(table), _credit_key(table)))


def dedup_credit_table(cat: Catalog, table: str, more: DataFrame | None = None) -> int:
    """Add the rows of ``more`` to ``table`` and keep the newest row per credit key; returns
    rows removed.

    The search for repeated keys moves key columns only, and only slots that hold one are
    written anew.
    """
    keys = _credit_key(table)
    if more is not None:
        cat.append(table, more)
    repeated = cat.replace(f"_repeated_{table}", M.repeated_keys(cat.read(table), keys))
    removed = _excess(repeated)
    if removed:
        cat.change(table, repeated.select(F.col(keys[0]).alias("id")), lambda rows: M.dedup_repeated(rows, repeated, keys))
    return removed


def land_credits(cat: Catalog, table: str, work: DataFrame, fetch: Fetcher) -> None:
    """Look up the credits of ``work``: a movie's own, a show's through its latest season."""
    if table.startswith("movie_"):
        land_lookups(cat, "movie_credits", work, fetch)
        return
    land_lookups(cat, "tv_details", work, fetch)
    details = ok_payloads(latest_responses(lookups(cat), "tv_details", work))
    seasons = P.latest_season(P.tv_details_rows(details))
    land_lookups(cat, "season_credits", seasons.select(F.col("tv_id").alias("id"), "season_number"), fetch)


def credits_step(cat: Catalog, table: str, run_ts: dt.datetime, n: int = 0, seed: int = 0,
                 crew_limit: int | None = P.CREW_LIMIT, fetch: Fetcher | None = None) -> StepResult:
    """Flatten landed credits for parents without any, append, deduplicate."""
    work = _fix_worklist(cat, table, credits_worklist(cat, table, n, seed))
    if fetch:
        land_credits(cat, table, work, fetch)
    statuses, rows = credit_rows(cat, table, work, run_ts, crew_limit=crew_limit)
    statuses = cat.replace(f"_statuses_{table}", statuses)
    added = cat.append(table, rows)
    rows_written = added.count()
    removed = dedup_credit_table(cat, table)
    record_nulls(cat, table, added, run_ts)
    record_ledger(cat, table, statuses, run_ts)
    record_skipped(cat, table, statuses, run_ts)
    record_audit(cat, [table], run_ts)
    counts = statuses.agg(F.count("*").alias("c"), F.count_if(F.col("status") == 200).alias("ok")).first()
    return StepResult(CREDIT_SPECS[table]["contract"], counts["c"], counts["ok"], counts["c"] - counts["ok"],
                      rows_written, removed)


# ----- table creation and the whole refresh -------------------------------------------

def ensure_tables(cat: Catalog, names: list[str] = CORE_TABLES) -> list[tuple[str, bool]]:
    """Create each absent table empty, typed as declared; existing ones are untouched."""
    out = []
    for name in names:
        existed = cat.has(name)
        if not existed:
            cat.replace(name, cat.spark.createDataFrame([], SCHEMAS[name]))
        out.append((name, existed))
    return out


STEP_ORDER = ["discover_movie_ids", "discover_tv_ids", "movie_details_refresh", "tv_details_refresh",
              "movie_cast_load", "movie_crew_load", "tv_cast_load", "tv_crew_load"]


def run_step(cat: Catalog, step: str, as_of: dt.date, run_ts: dt.datetime, n: int, seed: int,
             crew_limit: int | None = P.CREW_LIMIT, fetch: Fetcher | None = None) -> StepResult:
    if step == "discover_movie_ids":
        return discover_step(cat, "movie_ids", as_of, run_ts, n, seed)[0]
    if step == "discover_tv_ids":
        return discover_step(cat, "tv_series_ids", as_of, run_ts, n, seed)[0]
    if step == "movie_details_refresh":
        return details_step(cat, "movies", run_ts, n, seed, fetch=fetch)
    if step == "tv_details_refresh":
        return details_step(cat, "tv_shows", run_ts, n, seed, fetch=fetch)
    table = {"movie_cast_load": "movie_cast", "movie_crew_load": "movie_crew",
             "tv_cast_load": "tv_show_cast", "tv_crew_load": "tv_show_crew"}[step]
    return credits_step(cat, table, run_ts, n, seed, crew_limit, fetch)


@dataclass
class RefreshRun:
    results: list[StepResult]
    failed_step: str | None = None
    error: BaseException | None = None

    def require_finished(self) -> None:
        """Raise when a step failed, for jobs whose result needs the whole refresh."""
        if self.failed_step:
            raise RuntimeError(f"the refresh stopped in step {self.failed_step}") from self.error


def refresh(cat: Catalog, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS, n: int = 0, seed: int = 0,
            skip_discovery: bool = False, skip_details: bool = False, skip_credits: bool = False,
            crew_limit: int | None = P.CREW_LIMIT, fetch: Fetcher | None = None, done: Collection[str] = (),
            on_step: Callable[[StepResult], None] | None = None) -> RefreshRun:
    """Run the refresh steps in order, but for those in ``done``; ``on_step`` hears of each.

    The first failing step ends the run: it and later steps report nothing and write
    no audit row, and the run records which step failed and why.  Because a step
    writes its ledger rows only after its data, rerunning resumes it.
    """
    ensure_tables(cat)
    take_deliveries(cat)
    steps = [s for s in STEP_ORDER
             if s not in done and not (skip_discovery and s.startswith("discover"))
             and not (skip_details and s.endswith("details_refresh"))
             and not (skip_credits and s.endswith("_load"))]
    run = RefreshRun([])
    for step in steps:
        try:
            result = run_step(cat, step, as_of, run_ts, n, seed, crew_limit, fetch)
            if on_step:
                on_step(result)
            run.results.append(result)
        except Exception as exc:
            LOG.exception("refresh stopped in step %s", step)
            run.failed_step, run.error = step, exc
            break
    return run


def results_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame([(r.step, r.candidates, r.succeeded, r.skipped, r.rows_written)
                                  for r in results], STEP_RESULT_SCHEMA)
