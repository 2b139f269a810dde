"""Jobs that go on in the work folder of an earlier run, on small tables built here."""

import datetime as dt
import gzip
import json

import pytest

from reelhouse.operators import payloads as P
from reelhouse.plans import jobs
from reelhouse.plans import refresh as R
from reelhouse.session import new_work_dir
from reelhouse.sources.catalog import Catalog
from tests.tables import FETCHED, response, store_table

@pytest.fixture()
def small(spark, scratch):
    """Four blank movies; the first one's payload carries the id of the second."""
    store_table(spark, scratch, "movies", [{"id": i} for i in (1, 2, 3, 4)])
    crew = [{"id": 100 + i, "credit_id": f"c{i}", "name": f"Member {i}", "job": "Grip"} for i in range(60)]
    store_table(spark, scratch, "api_responses", [
        response("movie_details", 1, {"id": 2, "title": "Second"}),
        response("movie_details", 2, {"id": 2, "title": "Second"}),
        response("movie_details", 3, {"id": 3, "title": "Third"}),
        response("movie_details", 4, None),
        response("movie_credits", 1, {"cast": [], "crew": crew})])
    store_table(spark, scratch, "export_lines", [
        {"file_name": f"{kind}_ids_12_31_2026.json.gz", "line": json.dumps({"id": i})}
        for kind in ("movie", "tv_series") for i in (4, 5, 6)])
    return scratch


def test_second_discovery_finds_nothing(spark, small):
    work = new_work_dir(spark, "lasting")
    as_of = dt.date(2027, 1, 1)
    first = jobs.discover_movie_ids(spark, small, as_of=as_of, work=work)
    assert sorted(r["id"] for r in first.collect()) == [5, 6]
    assert jobs.discover_movie_ids(spark, small, as_of=as_of, work=work).count() == 0


def test_backlog_drain_looks_up_every_id_and_resumes(spark, small):
    work = new_work_dir(spark, "lasting")
    rounds = jobs.details_backlog_drain(spark, small, n=1, work=work).collect()
    assert [tuple(r) for r in rounds] == [(1, 1, 3), (2, 1, 2), (3, 1, 1), (4, 1, 0)]
    ledger = Catalog(spark, small, work).read("fetch_ledger").where("step = 'movies_info'")
    assert sorted(r["id"] for r in ledger.collect()) == [1, 2, 3, 4]
    assert jobs.details_backlog_drain(spark, small, n=1, work=work).count() == 0


@pytest.mark.parametrize("limit, rows", [(P.CREW_LIMIT, 50), (None, 60)])
def test_crew_limit(spark, small, limit, rows):
    assert jobs.movie_crew_load(spark, small, crew_limit=limit).count() == rows


def test_dedup_preview_counts_without_writing(spark, scratch):
    row = {"movie_id": 1, "person_id": 2, "credit_id": "c"}
    store_table(spark, scratch, "movie_cast", [row, row, {**row, "credit_id": None}])
    work = new_work_dir(spark, "lasting")
    assert [tuple(r) for r in jobs.credit_dedup(spark, scratch, work=work, preview=True).collect()] == [("movie_cast", 1)]
    assert Catalog(spark, scratch, work).paths("movie_cast") == [f"{scratch}/movie_cast.parquet"]
    assert jobs.credit_dedup(spark, scratch, work=work).count() == 2
    assert Catalog(spark, scratch, work).read("_dedup_report").first()["removed"] == 1


def test_movie_numbers_and_countries_as_given(spark):
    payloads = [{"id": 1, "runtime": 95.0, "budget": 1e6, "revenue": 9007199254740993, "origin_country": ["US", "FR"]},
                {"id": 2, "runtime": 95.5, "vote_count": 7, "origin_country": [1, 2]},
                {"id": 3, "origin_country": []}, {"id": 4, "origin_country": "US"}]
    latest = spark.createDataFrame([(p["id"], json.dumps(p), FETCHED) for p in payloads],
                                   "id BIGINT, payload STRING, fetched_at TIMESTAMP_NTZ")
    rows = P.movie_details_rows(latest).orderBy("id").select("runtime", "budget", "revenue", "vote_count", "origin_country")
    assert [tuple(r) for r in rows.collect()] == [
        (95, 1000000, 9007199254740993, None, ["US", "FR"]), (None, None, None, 7, None),
        (None, None, None, None, []), (None, None, None, None, None)]


def test_refresh_steps_call_the_service(spark, scratch):
    """The service is a function made up for the test; show 1 has two seasons."""
    def service(endpoint, key, season):
        if endpoint == "tv_details":
            seasons = [{"season_number": n, "air_date": f"202{n}-01-01"} for n in (1, 2)]
            return 200, json.dumps({"id": key, "name": "Show", "seasons": seasons})
        if endpoint == "season_credits":
            return 200, json.dumps({"cast": [{"id": 10 * season, "name": "Actor", "credit_id": "c"}]})
        return 404, None

    store_table(spark, scratch, "tv_shows", [{"id": 1}])
    store_table(spark, scratch, "movies", [{"id": 9}])
    cat = R.open_catalog(spark, scratch, "live")
    ts = dt.datetime(2027, 1, 1)
    assert R.details_step(cat, "movies", ts, fetch=service).skipped == 1
    assert cat.read("movies").count() == 0
    R.details_step(cat, "tv_shows", ts, fetch=service)
    R.credits_step(cat, "tv_show_cast", ts, fetch=service)
    assert cat.read("tv_shows").first()["name"] == "Show"
    assert [r["person_id"] for r in cat.read("tv_show_cast").collect()] == [20]
