"""Nested texts, collections and separation between performers, checked on built rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from reelhouse.functions.nested import _items
from reelhouse.operators import links as L
from reelhouse.plans.links import movie_documents, separation_degrees
from tests.tables import store_table


@pytest.mark.parametrize("field, text, items", [
    ("genres", "[{'id': 18, 'name': 'Drama'}, {'id': None, 'name': \"Children's\"}]", [("18", "Drama"), (None, "Children's")]),
    ("genres", '[{"id":18,"name":"Dr\\u00e4ma"},{"name":null}]', [("18", "Dräma"), (None, None)]),
    ("genres", r"""[{'id': 1, 'name': 'The "Big" \'id\': 7\xa0\\'}]""", [("1", "The \"Big\" 'id': 7\xa0\\")]),
    ("genres", '[{"id":1,"name":"\\ud83d\\ude00 \\ud83d"}]', [("1", "\U0001f600 �")]),
    ("spoken_languages", "[{'english_name': 'JA', 'iso_639_1': 'ja', 'name': 'x'}]", [("ja", "x")]),
    ("production_countries", '[{"iso_3166_1":"AC","name":"x"}]', [("AC", "x")]),
    ("belongs_to_collection", "{'id': 9, 'name': 'Saga', 'poster_path': None}", [("9", "Saga")]),
    ("belongs_to_collection", "[{'id': 9, 'name': 'Saga'}]", None),
    ("genres", "{'id': 9}", None), ("genres", "[1]", None), ("genres", "", None), ("genres", "[{'id': 1", None),
    ("genres", "__import__('os')", None), ("genres", "[" * 100_000, None), ("genres", "[ ]", []), ("genres", None, None)])
def test_nested_items(field, text, items):
    assert _items(field, text) == items


def test_link_rows_and_unreadable_texts(spark):
    movies = spark.createDataFrame(
        [(1, None, "[{'id': 1, 'name': 'A'}, {'id': 1, 'name': 'A'}]", "[]", None, None), (2, "{'id': 5, 'na", None, None, None, None)],
        "id BIGINT, belongs_to_collection STRING, genres STRING, production_companies STRING, "
        "production_countries STRING, spoken_languages STRING")
    objects = L.nested_objects(movies)
    assert sorted(tuple(r) for r in L.link_rows(objects).collect()) == [(1, "genres", 0, "1", "A"), (1, "genres", 1, "1", "A")]
    assert [tuple(r) for r in objects.where("items IS NULL").select("movie_id", "field", "unreadable").collect()] == [
        (2, "belongs_to_collection", "{'id': 5, 'na")]


def test_collection_rollup_prefers_newer_texts(spark):
    saga, other = "{'id': 9, 'name': 'Saga'}", '{"id":7,"name":"Other"}'
    day = dt.date(2020, 1, 1)
    movies = spark.createDataFrame(
        [(1, saga, day, 10, None), (2, saga, None, None, 5), (3, saga, None, 1, 1), (4, None, day, 3, 3), (5, other, None, None, None),
         (6, "{'id': None, 'name': 'Saga'}", day, 1, 1)],
        "id BIGINT, belongs_to_collection STRING, release_date DATE, budget BIGINT, revenue BIGINT")
    newer = spark.createDataFrame([(3, None), (4, '{"id":9,"name":"Saga"}'), (8, other)], "movie_id BIGINT, belongs_to_collection STRING")
    got = sorted(tuple(r) for r in L.collection_rollup(movies, newer).collect())
    assert got == [(7, "Other", 1, None, None, 0, 0), (9, "Saga", 3, day, day, 13, 8)]


def _degrees(casts, start):
    """Breadth-first search in plain Python."""
    titles, people = defaultdict(set), defaultdict(set)
    for title, person in casts:
        titles[person].add(title)
        people[title].add(person)
    found, edge = {start: 0}, [start]
    while edge:
        reached = {p for e in edge for t in titles[e] for p in people[t]} - set(found)
        found.update({p: found[edge[0]] + 1 for p in reached})
        edge = list(reached)
    return found


def test_separation_degrees_match_search(spark, scratch):
    """A chain over movies, a show whose id equals a movie's, repeats, and NULLs that link nobody."""
    movies = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 2), (9, 8), (9, None), (5, None), (2, 7), (7, 7)]
    shows = [(9, 4), (9, 5), (1, 6), (1, 10)]
    store_table(spark, scratch, "movie_cast", [{"movie_id": t, "person_id": p} for t, p in [*movies, (None, 8), (None, 1)]])
    store_table(spark, scratch, "tv_show_cast", [{"tv_id": t, "person_id": p} for t, p in shows])
    casts = [(("movie", t), p) for t, p in movies if p] + [(("show", t), p) for t, p in shows]
    for start, first in ((None, 2), (5, 5), (77, 77)):
        got = separation_degrees(spark, scratch, start)
        assert sorted(tuple(r) for r in got.collect()) == sorted(_degrees(casts, first).items())


def test_cast_changes_compare_latest_usable_lookups(spark):
    old, new = dt.date(2026, 1, 1), dt.date(2026, 2, 1)

    def row(title, day, hour, cast, status=200, entity="movie"):
        payload = None if status != 200 else json.dumps({"id": title} if cast is None else {"id": title, "cast": [
            {"id": person, "name": name, "order": n} for n, (person, name) in enumerate(cast)]})
        return title, entity, day, status, payload, dt.datetime(day.year, day.month, day.day, hour)

    lookups = spark.createDataFrame([
        row(1, old, 1, [(9, "superseded")]), row(1, old, 2, [(5, "A"), (5, "A"), (6, "B"), (None, "nobody")]),
        row(1, new, 1, [(7, "C"), (5, "renamed")]), row(1, new, 1, [(7, "C"), (5, "renamed")]), row(1, new, 1, None, 500),
        row(1, old, 1, [], entity="tv"), row(1, new, 1, [(5, "A")], entity="tv"),
        row(2, old, 1, [(5, "A")]), row(2, new, 1, [(5, "A")]), row(2, new, 2, None, 404),
        row(3, old, 1, [(5, "A")]), row(4, old, 1, [(5, "A")]), row(4, new, 1, None)],
        "title_id BIGINT, entity STRING, load_date DATE, status INT, payload STRING, fetched_at TIMESTAMP_NTZ")
    want = [("movie", 1, 6, "left", "B"), ("movie", 1, 7, "joined", "C"), ("tv", 1, 5, "joined", "A")]
    assert sorted(tuple(r) for r in L.cast_changes(lookups, old, new).collect()) == want
    swapped = {(*r[:3], {"left": "joined", "joined": "left"}[r[3]], r[4]) for r in want}
    assert {tuple(r) for r in L.cast_changes(lookups, new, old).collect()} == swapped


def test_movie_documents_hold_all_credits_in_order(spark, scratch):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    store_table(spark, scratch, "movies", [
        {"id": 1, "title": "One", "genres": "[{'id': 2, 'name': 'B'}, {'id': 1, 'name': 'A'}]", "belongs_to_collection": '{"id":1,"name":"Saga"}'},
        {"id": 2, "title": "Two", "genres": "[{'id': 2,"}, {"id": 3, "title": ""}, {"id": 4}])
    cast = {"movie_id": 1, "person_id": 5, "credit_id": "a", "cast_order": None, "inserted_at": early}
    store_table(spark, scratch, "movie_cast", [
        cast, {**cast, "name": "newer", "inserted_at": late}, {**cast, "person_id": 4, "cast_order": 1}, {**cast, "person_id": 3, "cast_order": 1},
        {**cast, "movie_id": 8}])
    store_table(spark, scratch, "movie_crew", [{"movie_id": 1, "person_id": p, "credit_id": "c", "department": d, "inserted_at": early}
                                               for p, d in ((1, None), (2, "a"), (3, "B"))])
    target = f"{scratch}/documents"
    one, two = sorted(movie_documents(spark, scratch, f"{scratch}/work", target).collect(), key=lambda r: r["id"])
    assert (one["collection"], one["genres"], two["collection"], two["genres"]) == ("Saga", ["B", "A"], None, [])
    assert [(p["person_id"], p["name"]) for p in one["performers"]] == [(3, None), (4, None), (5, "newer")]
    assert [p["person_id"] for p in one["crew"]] == [3, 2, 1] and two["performers"] == two["crew"] == []
    lines = [json.loads(r["value"]) for r in spark.read.text(target).collect()]
    assert {r["id"]: len(r["performers"]) for r in lines} == {1: 3, 2: 0}
