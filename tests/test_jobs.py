"""Jobs checked by exact round trips and by recomputation from the tables they read."""

import datetime as dt

import pandas as pd
import pytest

from reelhouse.plans import jobs
from reelhouse.plans.refresh import open_catalog
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.schemas import CREDIT_PARENTS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_catalog_versions_round_trip(spark, scratch):
    source = f"{scratch}/source"
    spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, name STRING").write.parquet(
        f"{source}/people.parquet")
    cat = Catalog(spark, source, f"{scratch}/work")
    cat.append("people", spark.createDataFrame([(3, "c")], "id BIGINT, name STRING"))
    assert _rows(cat.read("people")) == [(1, "a"), (2, "b"), (3, "c")]
    cat.replace("people", cat.read("people").where("id <> 2"))
    cat.append("people", spark.createDataFrame([(4, None)], "id BIGINT, name STRING"))
    assert _rows(cat.read("people")) == [(1, "a"), (3, "c"), (4, None)]
    # The source folder is never written.
    assert _rows(spark.read.parquet(f"{source}/people.parquet")) == [(1, "a"), (2, "b")]
    # A second catalog over the same folders resumes from what is on disk.
    again = Catalog(spark, source, f"{scratch}/work")
    assert _rows(again.read("people")) == [(1, "a"), (3, "c"), (4, None)]


@pytest.mark.parametrize("table", sorted(CREDIT_PARENTS))
def test_credit_dedup_keeps_one_row_per_key(spark, odd, table):
    keys = [CREDIT_PARENTS[table], "person_id", "credit_id"]
    source = spark.read.parquet(f"{odd}/{table}.parquet").toPandas()
    out = jobs.credit_dedup(spark, odd, table).toPandas()
    expected_keys = source[keys].drop_duplicates()
    assert len(out) == len(expected_keys)
    assert not out.duplicated(subset=keys).any()
    # Each kept row is the latest inserted row of its key (NULL inserted_at last).
    latest = (source.assign(_null=source["inserted_at"].isna())
              .sort_values(["_null", "inserted_at"], ascending=[True, False])
              .groupby(keys, dropna=False)["inserted_at"].first().reset_index())
    merged = out.merge(latest, on=keys, how="left", suffixes=("", "_want"))
    same = (merged["inserted_at"] == merged["inserted_at_want"]) | \
        (merged["inserted_at"].isna() & merged["inserted_at_want"].isna())
    assert same.all()


def test_widen_integer_columns_keeps_values(spark, odd):
    out = jobs.widen_integer_columns(spark, odd).toPandas().sort_values("id").reset_index(drop=True)
    src = (spark.read.parquet(f"{odd}/movies.parquet")
           .select("id", "budget", "revenue", "runtime", "vote_count", "popularity")
           .toPandas().sort_values("id").reset_index(drop=True))
    pd.testing.assert_frame_equal(out, src, check_dtype=False)


def test_daily_refresh_leaves_consistent_tables(spark, odd):
    cat = open_catalog(spark, odd, "refresh-test")
    from reelhouse.plans import refresh as R
    R.refresh(cat)
    movies = cat.read("movies").toPandas()
    assert not movies["id"].duplicated().any()
    for table, parent in CREDIT_PARENTS.items():
        credits = cat.read(table).toPandas()
        assert not credits.duplicated(subset=[parent, "person_id", "credit_id"]).any(), table
    # Every step of the run is in the audit log.
    audit = cat.read("last_updates").toPandas()
    assert len(audit) >= len(spark.read.parquet(f"{odd}/last_updates.parquet").toPandas()) + 8
