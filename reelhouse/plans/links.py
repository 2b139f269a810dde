"""Links between movies and what their nested text names, and between performers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import links as L
from reelhouse.operators import merge as M
from reelhouse.plans import RUN_TS
from reelhouse.plans import refresh as R
from reelhouse.session import new_work_dir
from reelhouse.sources.catalog import Catalog


def catalog_links(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Genres, companies, countries, languages and collections of movies after a details refresh.

    Texts that can't be read go to the ``_unreadable_texts`` table of ``work``.
    """
    cat = R.open_catalog(spark, root, "links", work)
    R.details_step(cat, "movies", RUN_TS)
    objects = cat.replace("_nested_objects", L.nested_objects(cat.read("movies")))
    cat.replace("_unreadable_texts", objects.where(F.col("items").isNull())
                .select("movie_id", "field", F.col("unreadable").alias("text")))
    return L.link_rows(objects)


def collection_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Size, release span, budget and revenue of each movie collection."""
    cat = Catalog(spark, root)
    return L.collection_rollup(cat.read("movies"), cat.read("movie_collections"))


def company_slate(spark: SparkSession, root: str) -> DataFrame:
    """Movies, total budget and total revenue of each production company by release year."""
    cat = Catalog(spark, root)
    return L.company_slate(cat.read("movies"), cat.read("movie_companies"))


def credit_turnover(spark: SparkSession, root: str, earlier: dt.date = dt.date(2026, 10, 1),
                    later: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """People who joined or left the cast of each movie and show between two loads."""
    return L.cast_changes(spark.read.parquet(f"{root}/cast_lookups.parquet"), earlier, later)


def movie_documents(spark: SparkSession, root: str, work: str | None = None, target: str | None = None) -> DataFrame:
    """Nested documents of all titled movies, for a search index or a website.

    They are also written as JSON lines to the new folder ``target``.  Texts that can't be
    read go to the ``_unreadable_texts`` table of ``work``.
    """
    cat = R.open_catalog(spark, root, "documents", work)
    movies = cat.read("movies")
    credits = [M.dedup_latest(cat.read(t), ["movie_id", "person_id", "credit_id"]) for t in ("movie_cast", "movie_crew")]
    documents = cat.replace("_movie_documents", L.movie_documents(movies, *credits))
    documents.write.option("ignoreNullFields", "false").json(target or f"{new_work_dir(spark, 'movie-documents')}/lines")
    titled = L.nested_objects(movies.where("title <> ''")).where("items IS NULL AND field IN ('genres', 'belongs_to_collection')")
    cat.replace("_unreadable_texts", titled.select("movie_id", "field", F.col("unreadable").alias("text")))
    return documents


def _busiest_performer(links: DataFrame) -> int | None:
    """The person in the casts of most movies; the smallest id among equals."""
    movies = links.where("kind = 'movie'").groupBy("person_id").agg(F.count("title_id").alias("movies"))
    first = movies.orderBy(F.desc("movies"), "person_id").first()
    return first["person_id"] if first else None


def separation_degrees(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Fewest shared titles between each performer and ``start`` (default: the busiest one).

    The search goes outward in rounds: from the people reached last to their titles not
    visited yet, and on to those titles' casts.  Each title is opened once, so a vast cast
    is read once, and what a round reached is stored before the next.
    """
    cat = R.open_catalog(spark, root, "separation")
    casts = [cat.read(table).select("person_id", F.lit(kind).alias("kind"), F.col(parent).alias("title_id"))
             for table, kind, parent in (("movie_cast", "movie", "movie_id"), ("tv_show_cast", "show", "tv_id"))]
    links = cat.replace("_cast_links", casts[0].union(casts[1]).where(F.col("person_id").isNotNull()).distinct())
    start = _busiest_performer(links) if start is None else start
    people = "person_id BIGINT, degree INT"
    latest = cat.replace("_reached", spark.createDataFrame([] if start is None else [(start, 0)], people))
    cat.replace("_opened", spark.createDataFrame([], "kind STRING, title_id BIGINT"))
    degree = 0
    while not latest.isEmpty():
        degree += 1
        titles = links.join(latest, "person_id", "left_semi").select("kind", "title_id").distinct()
        titles = cat.append("_opened", titles.join(cat.read("_opened"), ["kind", "title_id"], "left_anti"))
        cast = links.join(titles, ["kind", "title_id"], "left_semi").select("person_id").distinct()
        latest = cat.append("_reached", cast.join(cat.read("_reached"), "person_id", "left_anti")
                            .withColumn("degree", F.lit(degree)))
    return cat.read("_reached")
