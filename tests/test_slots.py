"""Changes by key write only the slots that hold a changed key."""

import datetime as dt

import pytest

from reelhouse.operators import merge as M
from reelhouse.plans import refresh as R
from reelhouse.session import new_work_dir
from reelhouse.sources import files
from reelhouse.sources.catalog import Catalog
from tests.tables import response, store_table

LATER = dt.datetime(2027, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def written_slots(spark, cat, name):
    """Slot numbers in the newest version of a table."""
    newest = sorted(n for n in files.list_names(spark, f"{cat.work}/{name}"))[-1]
    folder = f"{cat.work}/{name}/{newest}"
    return newest.partition("-")[2], [n for n in files.list_names(spark, folder) if n.startswith("slot=")], files.list_names(spark, f"{folder}/_touched")


@pytest.fixture()
def slotted(spark, scratch):
    """A catalog whose movies are cut into slots by their first keyed change."""
    store_table(spark, scratch, "movies", [{"id": i, "title": f"Title {i}"} for i in range(400)])
    cat = Catalog(spark, scratch, new_work_dir(spark, "slots"), slot_bytes=3000)
    cat.change("movies", spark.range(1), lambda df: df)
    kind, slots, touched = written_slots(spark, cat, "movies")
    assert kind == "slots" and len(slots) <= len(touched) and len(touched) > 8
    return cat


def test_a_change_of_one_key_writes_one_slot(spark, slotted):
    before = rows(slotted.read("movies"))
    batch = spark.createDataFrame([(7, "New")], "id BIGINT, title STRING")
    old = slotted.read("movies")
    slotted.change("movies", batch, lambda df: M.update_from_batch(df, batch, ["title"], LATER))
    kind, slots, touched = written_slots(spark, slotted, "movies")
    assert (kind, len(slots), len(touched)) == ("changed", 1, 1)
    now = slotted.read("movies")
    assert now.columns == old.columns and now.count() == 400
    assert rows(now.where("id <> 7")) == [r for r in before if r[0] != 7]
    assert rows(now.where("id = 7").select("title", "updated_at")) == [("New", LATER)]
    assert rows(old) == before, "frames read before the change stay readable"


def test_emptied_slots_appended_rows_and_later_processes(spark, slotted):
    everyone = slotted.read("movies").select("id")
    slotted.change("movies", everyone, lambda df: df.where("id = 3"))
    assert rows(slotted.read("movies").select("id")) == [(3,)]
    stubs = M.insert_stubs(slotted.read("movies"), spark.createDataFrame([(3,), (900,), (901,)], "id BIGINT"), LATER)
    assert rows(slotted.append("movies", stubs).select("id")) == [(900,), (901,)]
    again = Catalog(spark, slotted.source, slotted.work)
    dead = spark.createDataFrame([(900,)], "id BIGINT")
    assert rows(again.change("movies", dead, lambda df: M.remove_ids(df, dead)).select("id")) == [(3,), (901,)]
    again.change("movies", again.read("movies"), lambda df: df.limit(0))
    assert again.has("movies") and again.read("movies").count() == 0


def test_a_details_step_rewrites_only_its_movies_slots(spark, scratch):
    store_table(spark, scratch, "movies", [{"id": i, "title": None if i in (5, 6) else "T"} for i in range(400)])
    store_table(spark, scratch, "api_responses", [response("movie_details", 5, {"id": 5, "title": "Five"}),
                                                  response("movie_details", 6, None, 404)])
    cat = Catalog(spark, scratch, new_work_dir(spark, "slots"), slot_bytes=3000)
    cat.change("movies", spark.range(1), lambda df: df)
    R.details_step(cat, "movies", LATER)
    kind, _, touched = written_slots(spark, cat, "movies")
    assert kind == "changed" and len(touched) <= 2
    assert rows(cat.read("movies").where("id in (5, 6)").select("id", "title")) == [(5, "Five")]
    assert cat.read("movies").count() == 399


def test_credit_dedup_rewrites_only_slots_with_repeats(spark, scratch):
    store_table(spark, scratch, "movie_cast", [{"movie_id": i, "person_id": 1, "credit_id": "c"} for i in [*range(300), 8, 8]])
    cat = Catalog(spark, scratch, new_work_dir(spark, "slots"), slot_bytes=3000)
    cat.change("movie_cast", spark.range(1), lambda df: df)
    more = cat.read("movie_cast").where("movie_id = 9")
    assert R.dedup_credit_table(cat, "movie_cast", more) == 3
    kind, _, touched = written_slots(spark, cat, "movie_cast")
    assert kind == "changed" and len(touched) <= 2 and cat.read("movie_cast").count() == 300
    assert R.dedup_credit_table(cat, "movie_cast") == 0
