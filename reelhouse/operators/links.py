"""Link rows from the nested text of movies, and totals per movie collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.nested import ID_MEMBER, nested_items


def nested_objects(movies: DataFrame) -> DataFrame:
    """``movie_id, field, items, unreadable``: one row per nested text that isn't empty.

    ``items`` lists the text's objects; when it can't be read, ``unreadable`` holds the text.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in ID_MEMBER])
    held = (movies.select(F.col("id").alias("movie_id"), F.explode(texts).alias("t"))
            .select("movie_id", "t.*").where("text <> '[]'"))
    read = held.withColumn("items", nested_items(F.col("field"), F.col("text")))
    return read.select("movie_id", "field", "items", F.when(F.col("items").isNull(), F.col("text")).alias("unreadable"))


def link_rows(objects: DataFrame) -> DataFrame:
    """One row per object of ``nested_objects``, with its place in the text."""
    placed = objects.select("movie_id", "field", F.posexplode("items").alias("position", "item"))
    return placed.select("movie_id", "field", "position", "item.item_id", "item.name")


def collection_rollup(movies: DataFrame, collections: DataFrame) -> DataFrame:
    """Members, release span, budget and revenue per collection id.

    ``collections`` (``movie_id, belongs_to_collection``, one row per movie) overrides the
    text of the movies it lists, also with NULL.  Texts that can't be read and NULL ids
    count as no collection.  Rows are summed inside tasks, so a vast collection is no burden.
    """
    newer = collections.select(F.col("movie_id").alias("id"), F.struct("belongs_to_collection").alias("newer"))
    text = F.when(F.col("newer").isNotNull(), F.col("newer.belongs_to_collection")).otherwise(
        F.col("belongs_to_collection"))
    members = (movies.select("id", "belongs_to_collection", "release_date", "budget", "revenue")
               .join(newer, "id", "left").withColumn("text", text).where(F.col("text").isNotNull())
               .withColumn("item", F.get(nested_items(F.lit("belongs_to_collection"), F.col("text")), 0))
               .withColumn("collection_id", F.col("item.item_id").try_cast("bigint")))
    return members.where(F.col("collection_id").isNotNull()).groupBy("collection_id").agg(
        F.max("item.name").alias("name"), F.count("*").alias("members"),
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
        F.coalesce(F.sum("budget"), F.lit(0)).alias("total_budget"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"))


def company_slate(movies: DataFrame, companies: DataFrame) -> DataFrame:
    """Movies, budget and revenue per production company and release year.

    ``companies`` (``movie_id, production_companies``, one row per movie) overrides the text
    of the movies it lists, also with NULL.  A company listed twice for a movie counts once.
    Companies are told apart by id; texts that can't be read name none.
    """
    newer = companies.select(F.col("movie_id").alias("id"), F.struct("production_companies").alias("newer"))
    text = F.when(F.col("newer").isNotNull(), F.col("newer.production_companies")).otherwise(F.col("production_companies"))
    listed = F.transform(nested_items(F.lit("production_companies"), F.col("text")),
                         lambda item: F.struct(item["item_id"].try_cast("bigint").alias("company_id"), item["name"].alias("name")))
    once = F.filter("listed", lambda item, at: F.array_position(F.col("listed.company_id"), item["company_id"]) == at + 1)
    rows = (movies.select("id", "production_companies", F.year("release_date").alias("release_year"), "budget", "revenue")
            .join(newer, "id", "left").withColumn("text", text).where("text IS NOT NULL AND text <> '[]'")
            .withColumn("listed", listed).select("release_year", "budget", "revenue", F.explode(once).alias("company")))
    return rows.groupBy("company.company_id", "release_year").agg(
        F.max("company.name").alias("name"), F.count("*").alias("movies"),
        F.coalesce(F.sum("budget"), F.lit(0)).alias("total_budget"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"))


def cast_changes(lookups: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """People in exactly one of the casts that two loads found for a title.

    ``lookups`` has full cast lookups per load.  The latest one of a title in a load counts,
    and only titles whose latest lookup gave a cast in both loads are compared: a failed
    lookup says nothing about who left.  People are told apart by id.
    """
    latest = (lookups.where(F.col("load_date").isin(earlier, later)).groupBy("entity", "title_id", "load_date")
              .agg(F.max(F.struct("fetched_at", (F.col("status") == 200).alias("ok"), "payload")).alias("r")))
    cast = F.from_json("r.payload", "cast ARRAY<STRUCT<id: BIGINT, name: STRING>>")["cast"]
    found = latest.where("r.ok").select("entity", "title_id", "load_date", cast.alias("cast"))
    pairs = found.groupBy("entity", "title_id").agg(
        *[F.max(F.when(F.col("load_date") == day, F.col("cast"))).alias(name) for name, day in (("before", earlier), ("after", later))])

    def side(cast: str, new: bool) -> Column:
        return F.transform(cast, lambda m: F.struct(m["id"].alias("person_id"), m["name"].alias("name"), F.lit(new).alias("new")))

    people = (pairs.where("before IS NOT NULL AND after IS NOT NULL")
              .select("entity", "title_id", F.explode(F.concat(side("before", False), side("after", True))).alias("m")).select("entity", "title_id", "m.*"))
    return (people.where("person_id IS NOT NULL").groupBy("entity", "title_id", "person_id")
            .agg(F.bool_and("new").alias("joined"), F.bool_or("new").alias("there"), F.max("name").alias("name"))
            .where("joined = there")
            .select("entity", "title_id", "person_id", F.when(F.col("joined"), "joined").otherwise("left").alias("change"), "name"))


def _listed(credits: DataFrame, members: list[str], order: list[str]) -> DataFrame:
    """``id, members``: a movie's credits in ``order``, nulls last."""
    place = F.struct(*[part for i, c in enumerate(order) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
    rows = credits.groupBy(F.col("movie_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct(place.alias("place"), F.struct(*members).alias("member")))).alias("rows"))
    return rows.select("id", F.col("rows.member").alias("members"))


def movie_documents(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """One nested row per titled movie: collection, genres, and all of its deduplicated credits.

    A text that can't be read names nothing.  A document holds the movie's whole cast, so
    the vastest cast must fit in one row.
    """
    performers = _listed(cast, ["person_id", "name", "character", "cast_order", "credit_id"], ["cast_order", "person_id", "credit_id"])
    workers = _listed(crew, ["person_id", "name", "department", "job", "credit_id"], ["department", "job", "person_id", "credit_id"])
    titled = movies.where("title <> ''").select(
        "id", "title", "release_date", "popularity",
        F.get(nested_items(F.lit("belongs_to_collection"), F.col("belongs_to_collection")), 0)["name"].alias("collection"),
        F.coalesce(nested_items(F.lit("genres"), F.col("genres"))["name"], F.array().cast("array<string>")).alias("genres"))
    for credits, name in ((performers, "performers"), (workers, "crew")):
        kind = credits.schema["members"].dataType
        titled = (titled.join(credits, "id", "left")
                  .withColumn(name, F.coalesce("members", F.array().cast(kind))).drop("members"))
    return titled
