"""Catalog insight reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import insights as I
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.responses import latest_responses


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Movie rows, voted rows and mean vote average per release year and genre."""
    return I.genre_trends(Catalog(spark, root).read("movies"))


def person_credits(spark: SparkSession, root: str) -> DataFrame:
    """Per person, movies, shows and credits held across the four credit tables."""
    cat = Catalog(spark, root)
    return I.person_credits(cat.read("movie_cast"), cat.read("movie_crew"),
                            cat.read("tv_show_cast"), cat.read("tv_show_crew"))


def crew_department_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each movie's crew credits per department, to spot partial crew loads."""
    return I.crew_department_mix(Catalog(spark, root).read("movie_crew"))


def show_season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Seasons declared per show against seasons with a landed credit lookup."""
    cat = Catalog(spark, root)
    shows = cat.read("tv_shows")
    seasons = latest_responses(cat.read("api_responses"), "season_credits", shows)
    return I.season_coverage(shows, seasons)


def person_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """People whose name or gender changed between credit tables or loads."""
    cat = Catalog(spark, root)
    return I.person_profile_drift({t: cat.read(t) for t in ("movie_cast", "movie_crew", "tv_show_cast", "tv_show_crew")})
