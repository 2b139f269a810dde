"""Show credits flattened from season lookups, and repairs of stored rows, on hand-written members."""

import json

from reelhouse.operators import merge as M
from reelhouse.operators import payloads as P

ROLES = [{"credit_id": "r1", "character": "Hero", "episode_count": 3}, {"credit_id": "r2", "character": "Twin", "episode_count": 2},
         {"credit_id": "r3", "character": "Ghost", "episode_count": None}]
FIELDS = ["person_id", "credit_id", "character", "cast_order", "total_episode_count", "cast_id", "surrogate_key"]


def _seasons(spark, **casts):
    rows = [(int(show[1:]), json.dumps({"cast": cast, "crew": cast})) for show, cast in casts.items()]
    return spark.createDataFrame(rows, "id BIGINT, payload STRING")


def test_first_role_stands_in_for_missing_values(spark):
    seasons = _seasons(spark, s7=[
        {"id": 1, "credit_id": None, "character": "", "order": 4, "roles": ROLES},
        {"id": 2, "credit_id": "own", "character": "Own", "order": 0, "cast_order": 8, "total_episode_count": 9, "cast_id": 70, "roles": ROLES},
        {"id": 3, "credit_id": "", "cast_order": 6, "roles": []}, {"id": 4, "credit_id": "c"}])
    rows = P.season_member_rows(seasons, "cast", None).orderBy("position")
    assert [tuple(r) for r in rows.select(*FIELDS).collect()] == [
        (1, "r1", "Hero", 4, 5, 1, "7-1-r1"), (2, "own", "Own", 0, 9, 70, "7-2-own"),
        (3, "", None, 6, None, 3, "7-3-"), (4, "c", None, None, None, 4, "7-4-c")]
    assert [None if r["roles"] is None else json.loads(r["roles"]) for r in rows.collect()] == [ROLES, ROLES, None, None]
    assert [r["person_id"] for r in P.season_member_rows(seasons, "crew", 2).orderBy("position").collect()] == [1, 2]


def test_backfill_fills_only_nulls_of_the_wanted_shows(spark):
    seasons = _seasons(spark, s7=[{"id": 1, "credit_id": "a", "character": "first", "order": 1}, {"id": 1, "credit_id": "b", "order": 2},
                                  {"id": None, "credit_id": "x"}], s8=[{"id": 1, "credit_id": "z"}]).withColumnRenamed("id", "tv_id")
    patch = P.backfill_patch(seasons, spark.createDataFrame([(7,), (7,)], "tv_id BIGINT"))
    assert [tuple(r) for r in patch.collect()] == [(7, 1, "b", None, 2, 1)]
    stored = spark.createDataFrame([(7, 1, None, None, None), (7, 1, "", "kept", 5), (8, 1, None, None, None)],
                                   "tv_id BIGINT, person_id BIGINT, credit_id STRING, character STRING, cast_order INT")
    filled = M.backfill_nulls(stored, patch, ["tv_id", "person_id"], ["credit_id", "character", "cast_order"])
    assert sorted(map(tuple, filled.collect()), key=str) == [(7, 1, "", "kept", 5), (7, 1, "b", None, 2), (8, 1, None, None, None)]
