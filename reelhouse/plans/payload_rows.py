"""Queries that flatten the latest landed lookups into catalog-shaped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import payloads as P
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.responses import latest_responses, ok_payloads

DETAIL_COLUMNS = ["request_id", "id", "adult", "belongs_to_collection", "budget", "genres",
                  "homepage", "imdb_id", "origin_country", "original_language", "original_title",
                  "popularity", "production_companies", "production_countries", "release_date",
                  "revenue", "runtime", "spoken_languages", "status", "title", "vote_average",
                  "vote_count"]
TV_DETAIL_COLUMNS = ["request_id", "id", "name", "episode_run_time", "in_production", "popularity",
                     "last_air_date", "number_of_episodes", "number_of_seasons", "origin_country",
                     "production_countries", "status", "type"]


def _latest(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    return latest_responses(Catalog(spark, root).read("api_responses"), endpoint)


def season_credit_responses(responses: DataFrame) -> DataFrame:
    """Per show: the chosen season and that season's latest credit response."""
    return P.season_responses(latest_responses(responses, "tv_details"),
                              latest_responses(responses, "season_credits"))


def movie_details_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's latest successful detail lookup as one catalog-shaped row."""
    return P.movie_details_rows(ok_payloads(_latest(spark, root, "movie_details"))).select(*DETAIL_COLUMNS)


def tv_details_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each show's latest successful detail lookup as one catalog-shaped row."""
    return P.tv_details_rows(ok_payloads(_latest(spark, root, "tv_details"))).select(*TV_DETAIL_COLUMNS)


def movie_cast_rows(spark: SparkSession, root: str) -> DataFrame:
    """The full cast of each movie's latest successful credit lookup."""
    return P.movie_cast_rows(ok_payloads(_latest(spark, root, "movie_credits")))


def movie_crew_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first fifty crew members of each movie's latest successful credit lookup."""
    return P.movie_crew_rows(ok_payloads(_latest(spark, root, "movie_credits")))


def latest_season(spark: SparkSession, root: str) -> DataFrame:
    """Per show, the season whose credits the loaders read."""
    details = P.tv_details_rows(ok_payloads(_latest(spark, root, "tv_details")))
    return P.latest_season(details)


def _season_ok(spark: SparkSession, root: str) -> DataFrame:
    chosen = season_credit_responses(Catalog(spark, root).read("api_responses"))
    return chosen.where((F.col("status") == 200) & F.col("payload").isNotNull())


def tv_cast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cast of each show's latest season credits, with the role fallbacks."""
    ok = _season_ok(spark, root).withColumnRenamed("tv_id", "id")
    return P.season_member_rows(ok, "cast", None)


def tv_crew_rows(spark: SparkSession, root: str) -> DataFrame:
    """First fifty crew of each show's latest season credits, with the fallbacks."""
    ok = _season_ok(spark, root).withColumnRenamed("tv_id", "id")
    return P.season_member_rows(ok, "crew", P.CREW_LIMIT)


def backfill_patch(spark: SparkSession, root: str) -> DataFrame:
    """Repair values per show and person for shows whose cast rows have gaps."""
    from reelhouse.plans.quality import backfill_candidates
    return P.backfill_patch(_season_ok(spark, root), backfill_candidates(spark, root))
