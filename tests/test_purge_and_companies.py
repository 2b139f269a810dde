"""Quarantine of orphan credits and company totals, on small rows built here."""

import datetime as dt

from reelhouse.operators.links import company_slate


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_companies_count_once_per_movie_in_either_format(spark):
    day = dt.date(2020, 5, 1)
    movies = [(1, "[{'id': 9, 'name': 'Old'}]", day, 10, None), (2, '[{"id": 9, "name": "A \\"B\\""}, {"id": 9, "name": "A"}]', day, 5, 7),
              (3, "[{'id': None, 'name': 'x'}, {'name': 'y'}, {'id': 4, 'name': \"It's\"}]", None, None, 1), (4, "[{'id': 9", day, 1, 1),
              (5, "[{'id': 9, 'name': 'Z'}]", day, 100, 100), (6, None, day, 1, 1), (7, "[]", day, 2, 2)]
    newer = [(5, None), (7, '[{"id": 4, "name": "It\'s"}]'), (99, '[{"id": 1, "name": "gone"}]')]
    got = company_slate(spark.createDataFrame(movies, "id BIGINT, production_companies STRING, release_date DATE, budget BIGINT, revenue BIGINT"),
                        spark.createDataFrame(newer, "movie_id BIGINT, production_companies STRING"))
    assert rows(got) == [(4, 2020, "It's", 1, 2, 2), (4, None, "It's", 1, 0, 1), (9, 2020, "Old", 2, 15, 7)]
