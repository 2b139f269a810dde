"""Operators checked against brute-force recomputation on small rows built here.

Each test builds a few dozen rows, including NULLs, ties and repeated keys, and
compares the Spark result with a plain-Python answer computed from the same rows.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import analytics as A
from reelhouse.operators import merge as M
from reelhouse.operators import quality as Q
from reelhouse.operators.quantiles import equal_count_edges, interpolated_percentiles


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def row_key(r):
    return tuple(_nulls_last(v) for v in r)


def _credit_rows(seed: int, n: int = 60):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(n):
        key = rng.choice(["a", "b", "c", None])
        person = rng.choice([1, 2, None])
        name = rng.choice(["x", "y", "", None])
        ts = rng.choice([None, base, base + dt.timedelta(hours=1), base + dt.timedelta(hours=2)])
        upd = rng.choice([None, base, base + dt.timedelta(days=1)])
        rows.append((key, person, name, ts, upd))
    return rows


CREDIT_SCHEMA = "credit_id STRING, person_id BIGINT, name STRING, inserted_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dedup_latest_matches_brute_force(spark, seed):
    rows = _credit_rows(seed)
    df = spark.createDataFrame(rows, CREDIT_SCHEMA)
    got = sorted(M.dedup_latest(df, ["credit_id"]).collect(), key=lambda r: _nulls_last(r[0]))

    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = []
    for key, members in groups.items():
        # Latest inserted_at first (NULLs last), then the other columns ascending, NULLs last.
        members.sort(key=lambda r: ((r[3] is None), -(r[3].timestamp()) if r[3] else 0,
                                    _nulls_last(r[1]), _nulls_last(r[2]), _nulls_last(r[4])))
        want.append(members[0])
    want.sort(key=lambda r: _nulls_last(r[0]))
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("seed", [4, 5])
def test_dedup_earliest_matches_brute_force(spark, seed):
    rows = _credit_rows(seed)
    df = spark.createDataFrame(rows, CREDIT_SCHEMA)
    got = sorted((tuple(r) for r in M.dedup_earliest(df).collect()), key=row_key)

    groups = {}
    for r in rows:
        groups.setdefault(r[:3], []).append(r)
    want = []
    for members in groups.values():
        members.sort(key=lambda r: (_nulls_last(r[3]), _nulls_last(r[4])))
        want.append(members[0])
    assert got == sorted(want, key=row_key)
    assert len(got) == len({r[:3] for r in rows})


def test_backfill_fills_only_nulls(spark):
    table = spark.createDataFrame(
        [(1, 10, None, None), (1, 11, "", 3), (2, 10, None, None), (3, 10, "kept", 1)],
        "tv_id BIGINT, person_id BIGINT, character STRING, cast_order INT")
    patch = spark.createDataFrame(
        [(1, 10, "filled", 7), (1, 11, "other", 9), (3, 10, "new", 2)],
        "tv_id BIGINT, person_id BIGINT, character STRING, cast_order INT")
    got = sorted(tuple(r) for r in M.backfill_nulls(table, patch, ["tv_id", "person_id"],
                                                    ["character", "cast_order"]).collect())
    assert got == [(1, 10, "filled", 7), (1, 11, "", 3), (2, 10, None, None), (3, 10, "kept", 1)]


def test_sample_ids_is_exact_and_repeatable(spark):
    ids = spark.range(1000)
    a = [r.id for r in M.sample_ids(ids, 37, seed=3).collect()]
    b = [r.id for r in M.sample_ids(ids, 37, seed=3).collect()]
    assert len(a) == 37 == len(set(a)) and sorted(a) == sorted(b)
    assert M.sample_ids(ids, 5000).count() == 1000
    assert M.sample_ids(ids, 0).count() == 1000


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_interpolated_percentiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    a = np.round(rng.lognormal(3, 2, 5000), 1)          # many repeated values
    b = rng.integers(0, 5, 301).astype(float)           # few distinct values
    c = np.array([42.0])                                # a single value
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", float(v)) for v in c]
    values = spark.createDataFrame(rows, "measure STRING, v DOUBLE").repartition(7)
    got = interpolated_percentiles(values, [0.01, 0.5, 0.99])
    for name, arr in [("a", a), ("b", b), ("c", c)]:
        for p in (0.01, 0.5, 0.99):
            assert got[name][p] == pytest.approx(float(np.percentile(arr, 100 * p)), rel=1e-12)


def test_equal_count_edges_match_sorted_ranks(spark):
    rng = np.random.default_rng(7)
    a = np.sort(np.round(rng.normal(0, 10, 999), 0))
    values = spark.createDataFrame([("m", float(v)) for v in a], "measure STRING, v DOUBLE")
    edges = equal_count_edges(values, 8)["m"]
    n = len(a)
    assert edges[:-1] == [float(a[n * i // 8]) for i in range(8)]
    assert edges[-1] == math.inf


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    xs = list(np.round(rng.normal(5, 2, 777), 3)) + [None, None]
    df = spark.createDataFrame([(None if x is None else float(x),) for x in xs], "x DOUBLE")
    got = [tuple(r) for r in A.histogram(df, F.col("x"), 50).collect()]
    vals = [x for x in xs if x is not None]
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 50
    counts = [0] * 50
    for x in vals:
        b = next((b for b in range(1, 51) if x < lo + b * w), 50)
        counts[b - 1] += 1
    assert [r[0] for r in got] == list(range(1, 51))
    assert [r[3] for r in got] == counts
    assert sum(counts) == len(vals)


def test_histogram_of_constant_and_empty(spark):
    same = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x DOUBLE")
    assert [tuple(r) for r in A.histogram(same, F.col("x")).collect()] == [(1, 2.0, 2.0, 2)]
    empty = spark.createDataFrame([(None,)], "x DOUBLE")
    assert A.histogram(empty, F.col("x")).count() == 0


def test_convert_date_column_is_all_or_nothing(spark):
    good = spark.createDataFrame([(1, "2020-01-31"), (2, None)], "id BIGINT, d STRING")
    converted, ok = Q.convert_date_column(good, "d")
    assert ok and converted.columns == ["id", "d"]
    assert converted.schema["d"].dataType.simpleString() == "date"
    assert [r.d for r in converted.orderBy("id").collect()] == [dt.date(2020, 1, 31), None]

    # One empty string blocks the retype; both columns stay.
    bad = spark.createDataFrame([(1, "2020-01-31"), (2, "")], "id BIGINT, d STRING")
    kept, ok = Q.convert_date_column(bad, "d")
    assert not ok and kept.columns == ["id", "d", "d_new"]
    assert [r.d for r in kept.orderBy("id").collect()] == ["2020-01-31", ""]


def test_widen_integers_keeps_values_and_order(spark):
    df = spark.createDataFrame([(1, 2_000_000_000, 5), (2, None, -3)], "id INT, big INT, small INT")
    out = Q.widen_integers(df, ["big"])
    assert out.columns == df.columns
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"id": "bigint", "big": "bigint", "small": "int"}
    assert [tuple(r) for r in out.orderBy("id").collect()] == [tuple(r) for r in df.orderBy("id").collect()]


def _responses(seed: int, n: int = 80):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(n):
        rows.append((rng.choice(["movie_details", "season_credits"]), rng.choice([1, 2, 3, 4, None]),
                     rng.choice([None, 1, 2]), rng.choice([200, 404, 429, None]), rng.randint(1, 3),
                     rng.choice([None, '{"a": 1}', '{"b": 2}']),
                     rng.choice([None, base, base + dt.timedelta(hours=1)])))
    return rows


def _latest_brute_force(rows, endpoint, ids):
    """Per key, the greatest (fetched_at, status is 200, payload), NULLs lowest."""
    best = {}
    for r in rows:
        if r[0] != endpoint or r[1] not in ids:
            continue
        key = (r[0], r[1], r[2])
        rank = ((r[6] is not None, r[6] or dt.datetime.min),
                (r[3] is not None, r[3] == 200 if r[3] is not None else False),
                (r[5] is not None, r[5] or ""))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((tuple(r) for _, r in best.values()), key=row_key)


@pytest.mark.parametrize("seed", [0, 1])
def test_latest_responses_restricted_to_ids(spark, seed):
    from reelhouse.sources.responses import latest_responses
    rows = _responses(seed)
    df = spark.createDataFrame(rows, "endpoint STRING, id BIGINT, season_number INT, status INT, "
                                     "attempts INT, payload STRING, fetched_at TIMESTAMP_NTZ")
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id BIGINT")
    for endpoint in ("movie_details", "season_credits"):
        early = latest_responses(df, endpoint, ids)
        late = latest_responses(df, endpoint).join(ids.distinct(), "id", "left_semi")
        got = sorted((tuple(r) for r in early.select(*df.columns).collect()), key=row_key)
        assert got == sorted((tuple(r) for r in late.select(*df.columns).collect()), key=row_key)
        # Rows tied on every ordering field may resolve to either one, so only the
        # fields the choice is defined by are compared.
        def chosen(rs):
            return sorted(((r[0], r[1], r[2], r[6], r[3] == 200, r[5]) for r in rs), key=row_key)
        assert chosen(got) == chosen(_latest_brute_force(rows, endpoint, {1, 3}))


def test_worklists_do_not_send_the_ledger_through_the_driver(spark):
    ledger = spark.createDataFrame([("a", 1), ("b", 2)], "step STRING, id LONG")
    left = M.worklist_minus_ledger(spark.range(4), ledger, "a")
    assert sorted(r["id"] for r in left.collect()) == [0, 2, 3]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()


def test_rows_held_reduces_the_table_to_the_batch_first(spark):
    batch = spark.createDataFrame([(1, "x"), (9, "y")], "id LONG, title STRING")
    held = M.rows_held(batch, spark.range(4))
    assert [tuple(r) for r in held.collect()] == [(1, "x")]
