"""Jobs that keep a lasting catalog current, on small tables and files built here."""

import datetime as dt
import gzip
import json
import threading
from reelhouse.plans import refresh as R
from reelhouse.session import new_work_dir
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.lookups import KEPT, lookups, take_deliveries
from tests.tables import response, store_table

NOW = dt.datetime(2027, 1, 1, 3)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_small_delivery_leaves_kept_lookups_where_they_are(spark, scratch):
    cat = Catalog(spark, f"{scratch}/none", new_work_dir(spark, "lasting"))
    files = []
    for n, ids in enumerate([range(0, 2000), range(2000, 4000), [1, 5000]]):
        store_table(spark, f"{scratch}-{n}", "api_responses", [
            {**response("movie_details", i, {"title": f"{i * 7919}"}), "fetched_at": dt.datetime(2026, 12, 1 + n)} for i in ids])
        cat.append("api_responses", spark.read.parquet(f"{scratch}-{n}/api_responses.parquet"))
        kept = take_deliveries(cat)
        files.append(cat.paths(KEPT))
    assert set(files[1]) < set(files[2])
    assert kept.count() == 4001 and kept.where("id = 1").first()["fetched_at"].day == 3


def test_a_refresh_step_reads_kept_lookups_only(spark, scratch):
    store_table(spark, scratch, "movies", [{"id": 1}, {"id": 2}])
    store_table(spark, scratch, "api_responses", [response("movie_details", 1, {"id": 1, "title": "One"})])
    cat = Catalog(spark, scratch, new_work_dir(spark, "lasting"))
    take_deliveries(cat)
    assert not [f for f in lookups(cat).inputFiles() if "api_responses" in f]
    cat.append("api_responses", cat.read("api_responses").selectExpr(
        "endpoint", "2L id", "season_number", "status", "attempts", "'{\"id\": 2, \"title\": \"Two\"}' payload", "fetched_at"))
    R.details_step(cat, "movies", NOW)
    assert _rows(cat.read("movies").select("id", "title")) == [(1, "One"), (2, "Two")]


def test_a_credits_step_looks_through_the_lookups_once(spark, scratch):
    store_table(spark, scratch, "movies", [{"id": 1}])
    store_table(spark, scratch, "api_responses", [response("movie_credits", 1, {"cast": [{"id": 5, "credit_id": "c"}]})])
    cat = Catalog(spark, scratch, new_work_dir(spark, "lasting"))
    statuses, rows = R.credit_rows(cat, "movie_cast", cat.read("movies").select("id"), NOW)
    assert not [f for df in (statuses, rows) for f in df.inputFiles() if "api_responses" in f]
    assert _rows(statuses) == [(1, 200, True)] and [r["person_id"] for r in rows.collect()] == [5]
