"""Insight operators checked against plain-Python recomputation on small built rows.

The rows hold NULL keys and names, repeated credits, a genre name with an apostrophe,
empty and NULL genre lists, and shows without any landed season.
"""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelhouse.operators import insights as I
from reelhouse.sources.schemas import SCHEMAS


def test_genre_names_reads_both_quote_styles(spark):
    texts = ["[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]",
             """[{'id': 7, 'name': "Children's"}, {'id': 18, 'name': 'Drama'}, {'id': 18, 'name': 'Drama'}]""",
             "[]", None, "not a list", '[{"id":18,"name":"Drama"},{"id":7,"name":"Children\'s"}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, g STRING")
    got = {r["i"]: sorted(r["names"]) for r in df.select("i", I.genre_names(F.col("g")).alias("names")).collect()}
    assert got == {0: ["Comedy", "Drama"], 1: ["Children's", "Drama"], 2: [], 3: [], 4: [], 5: ["Children's", "Drama"]}


def _genre_movies(seed):
    rng = random.Random(seed)
    pool = ["Drama", "Comedy", "Children's", "Horror"]
    rows = []
    for i in range(80):
        names = rng.sample(pool, rng.randint(0, 3)) + rng.choice([[], ["Drama"]])
        parts = [f"{{'id': {k}, 'name': " + (f'"{n}"' if "'" in n else f"'{n}'") + "}"
                 for k, n in enumerate(names)]
        text = rng.choice([None, "[" + ", ".join(parts) + "]"]) if not names else "[" + ", ".join(parts) + "]"
        adult = rng.choice([False, False, True, None])
        date = rng.choice([None, dt.date(2020, 5, 1), dt.date(2021, 1, 2)])
        vote = rng.choice([None, 0.0, 5.5, 7.25])
        count = rng.choice([None, 0, 3])
        rows.append((i, adult, text, date, vote, count, names))
    return rows


def test_genre_trends_matches_recount(spark):
    rows = _genre_movies(3)
    df = spark.createDataFrame([r[:6] for r in rows],
                               "id BIGINT, adult BOOLEAN, genres STRING, release_date DATE, "
                               "vote_average DOUBLE, vote_count INT")
    want = defaultdict(lambda: [0, 0, 0.0])
    for _, adult, _, date, vote, count, names in rows:
        if adult is not False or date is None:
            continue
        for g in set(names):
            cell = want[(date.year, g)]
            cell[0] += 1
            if count is not None and count > 0:
                cell[1] += 1
                cell[2] += vote if vote is not None else 0.0
    voted_values = defaultdict(list)
    for _, adult, _, date, vote, count, names in rows:
        if adult is False and date is not None and count is not None and count > 0:
            for g in set(names):
                voted_values[(date.year, g)].append(vote)
    got = {(r["release_year"], r["genre"]): r for r in I.genre_trends(df).collect()}
    assert set(got) == set(want)
    for key, (movies, voted, _) in want.items():
        assert got[key]["movies"] == movies
        assert got[key]["voted_movies"] == voted
        present = [v for v in voted_values[key] if v is not None]
        mean = sum(present) / len(present) if present else None
        assert (got[key]["mean_vote_average"] is None) == (mean is None)
        if mean is not None:
            assert abs(got[key]["mean_vote_average"] - mean) < 1e-9


def _credits(seed, parent, with_department):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(50):
        rows.append(dict(
            parent=rng.choice([10, 11, 12, None]), person_id=rng.choice([1, 2, 3, None]),
            name=rng.choice(["Ana", "Bo", None]), credit_id=rng.choice(["c1", "c2", "c3", None]),
            department=rng.choice(["Sound", "Art", None]) if with_department else None,
            updated_at=rng.choice([None, base, base + dt.timedelta(days=1)])))
    rows += rows[:5]  # the same credit loaded twice
    return rows


def _frame(spark, table, parent, rows):
    cols = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    out = []
    for r in rows:
        values = {parent: r["parent"], "person_id": r["person_id"], "name": r["name"],
                  "credit_id": r["credit_id"], "department": r["department"], "updated_at": r["updated_at"]}
        out.append(tuple(values.get(c) for c in cols))
    return spark.createDataFrame(out, SCHEMAS[table])


def test_person_credits_matches_recount(spark):
    tables = {"movie_cast": ("movie_id", _credits(1, "movie_id", False)),
              "movie_crew": ("movie_id", _credits(2, "movie_id", True)),
              "tv_show_cast": ("tv_id", _credits(3, "tv_id", False)),
              "tv_show_crew": ("tv_id", _credits(4, "tv_id", False))}
    frames = {t: _frame(spark, t, p, rows) for t, (p, rows) in tables.items()}
    got = {r["person_id"]: r for r in I.person_credits(
        frames["movie_cast"], frames["movie_crew"], frames["tv_show_cast"], frames["tv_show_crew"]).collect()}

    sets = defaultdict(lambda: defaultdict(set))
    names = defaultdict(list)
    for table, (_, rows) in tables.items():
        is_movie, is_cast = table.startswith("movie_"), table.endswith("_cast")
        for r in rows:
            p = r["person_id"]
            if p is None:
                continue
            items = [("movie" if is_movie else "show", r["parent"]),
                     ("cast_credit" if is_cast else "crew_credit", r["credit_id"])]
            if table == "movie_crew":
                items.append(("department", r["department"]))
            for kind, item in items:
                if item is not None:
                    sets[p][kind].add(item)
                    names[p].append((r["name"] is not None, r["updated_at"] or dt.datetime.min, r["name"] or ""))
    assert set(got) == set(sets)
    for p, kinds in sets.items():
        row = got[p]
        assert row["movies"] == len(kinds["movie"])
        assert row["shows"] == len(kinds["show"])
        assert row["cast_credits"] == len(kinds["cast_credit"])
        assert row["crew_credits"] == len(kinds["crew_credit"])
        assert row["departments"] == sorted(kinds["department"])
        best = max(names[p])
        assert row["name"] == (best[2] if best[0] else None)


def test_crew_department_mix_shares(spark):
    rows = _credits(5, "movie_id", True)
    df = _frame(spark, "movie_crew", "movie_id", rows)
    distinct = {(r["parent"], r["department"], (r["credit_id"], r["person_id"])) for r in rows if r["parent"] is not None}
    per = defaultdict(int)
    total = defaultdict(int)
    for m, d, _ in distinct:
        per[(m, d)] += 1
        total[m] += 1
    got = {(r["movie_id"], r["department"]): r for r in I.crew_department_mix(df).collect()}
    assert set(got) == set(per)
    for (m, d), n in per.items():
        assert got[(m, d)]["crew_credits"] == n
        assert got[(m, d)]["movie_crew_credits"] == total[m]
        assert abs(got[(m, d)]["share"] - n / total[m]) < 1e-12


def test_season_coverage_counts_distinct_successful_seasons(spark):
    shows = spark.createDataFrame(
        [(1, "One", 3.0), (2, "Two", None), (3, "Three", 1.0), (3, "Three", 1.0), (4, None, 2.0)],
        "id BIGINT, name STRING, number_of_seasons DOUBLE")
    seasons = spark.createDataFrame(
        [(1, 1, 200), (1, 2, 200), (1, 3, 404), (1, None, 200), (1, 0, 200), (1, 4, 200), (2, 1, 200), (3, 1, 200), (9, 1, 200)],
        "id BIGINT, season_number INT, status INT")
    got = sorted(tuple(r) for r in I.season_coverage(shows, seasons).collect())
    assert got == [(1, "One", 3.0, 2, 1.0, False), (2, "Two", None, 1, None, None),
                   (3, "Three", 1.0, 1, 0.0, True), (3, "Three", 1.0, 1, 0.0, True),
                   (4, None, 2.0, 0, 2.0, False)]


def test_person_profile_drift_lists_only_what_changed(spark):
    columns = "person_id BIGINT, name STRING, gender INT, inserted_at TIMESTAMP_NTZ"
    day = [dt.datetime(2026, 1, n) for n in range(1, 5)]
    cast = spark.createDataFrame([(1, "Ann", 1, day[1]), (1, "Ann", 1, day[0]), (1, None, None, day[0]), (2, "Bo", 0, day[0]),
                                  (None, "X", 1, day[0]), (None, "Y", 2, day[0])], columns)
    crew = spark.createDataFrame([(1, "Ann ", 1, day[2]), (1, "Ann", 1, day[3]), (2, "Bo", 2, day[1])], columns)
    got = sorted(tuple(r) for r in I.person_profile_drift({"movie_cast": cast, "movie_crew": crew}).collect())
    assert got == [(1, "name", "Ann", day[0], day[3], ["movie_cast", "movie_crew"]),
                   (1, "name", "Ann ", day[2], day[2], ["movie_crew"]),
                   (2, "gender", "0", day[0], day[0], ["movie_cast"]), (2, "gender", "2", day[1], day[1], ["movie_crew"])]
