"""Headline figures and yearly rankings of the movie catalog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.formats import short_count, thousands
from reelhouse.functions.text import first_element

# Movie ids the yearly ranking leaves out by default.
DEFAULT_EXCLUDED_IDS = (1040159,)


def non_adult(movies: DataFrame) -> DataFrame:
    """Rows whose ``adult`` flag is exactly false (NULL is left out)."""
    return movies.where(F.col("adult") == F.lit(False))


def release_counts(movies: DataFrame, as_of: dt.date) -> DataFrame:
    """All movies, and movies released on or after the day before ``as_of``."""
    since = F.date_sub(F.lit(as_of), 1)
    return movies.agg(F.count("*").alias("total_movies"),
                      F.count_if(F.col("release_date") >= since).alias("released_since_yesterday"))


def peak_year(movies: DataFrame) -> DataFrame:
    """The year with the most dated non-adult movies; ties to the earliest year."""
    per_year = (non_adult(movies).where(F.col("release_date").isNotNull())
                .groupBy(F.year("release_date").alias("year")).agg(F.count("*").alias("count")))
    return per_year.orderBy(F.desc("count"), F.asc("year")).limit(1)


def latest_release(movies: DataFrame, as_of: dt.date) -> DataFrame:
    """The non-adult movie with the greatest release date up to the year of ``as_of``,
    ties to the greatest id, with its first origin country."""
    cand = non_adult(movies).where(F.year("release_date") <= as_of.year)
    return (cand.orderBy(F.desc("release_date"), F.desc("id")).limit(1)
            .select("title", "id", first_element(F.col("origin_country")).alias("country_code")))


def country_label(code: F.Column, name: F.Column) -> F.Column:
    """'' for a NULL or empty code, the country name when known, else the code."""
    return F.when(code.isNull() | (code == ""), F.lit("")).otherwise(F.coalesce(name, code))


def with_country_name(df: DataFrame, countries: DataFrame, code_col: str, out_col: str) -> DataFrame:
    """Left-join country names on ``code_col``.  The countries table is tiny and its
    size is known from file statistics, so Spark broadcasts it on its own."""
    names = countries.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = df.join(names, df[code_col] == names["_code"], "left")
    return joined.withColumn(out_col, country_label(F.col(code_col), F.col("_name"))).drop("_code", "_name")


def country_names(movies: DataFrame, countries: DataFrame) -> DataFrame:
    coded = movies.select("id", first_element(F.col("origin_country")).alias("country_code"))
    return with_country_name(coded, countries, "country_code", "country_name")


def dashboard_kpis(movies: DataFrame, countries: DataFrame, as_of: dt.date) -> DataFrame:
    """The headline row, always exactly one row.

    One scan feeds a per-year partial aggregate and a global one: counts, the latest
    release (``max_by`` over (release_date, id)) and the peak year (``max_by`` over
    (count, -year)).  No join is needed until the country name is looked up.
    """
    since = F.date_sub(F.lit(as_of), 1)
    is_non_adult = F.col("adult") == F.lit(False)
    candidate = is_non_adult & (F.year("release_date") <= as_of.year)
    order_key = F.when(candidate, F.struct("release_date", "id"))
    per_year = movies.groupBy(F.year("release_date").alias("year")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("release_date") >= since).alias("since"),
        F.count_if(is_non_adult & F.col("release_date").isNotNull()).alias("dated"),
        F.max_by(F.struct("title", "id", first_element(F.col("origin_country")).alias("code")),
                 order_key).alias("latest"),
        F.max(order_key).alias("latest_key"))
    top = per_year.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_movies"),
        F.coalesce(F.sum("since"), F.lit(0)).cast("long").alias("released_since_yesterday"),
        F.max_by("year", F.when(F.col("dated") > 0, F.struct("dated", (-F.col("year")).alias("neg"))))
        .alias("peak"),
        F.max_by("latest", "latest_key").alias("latest"))
    named = with_country_name(top.withColumn("code", F.col("latest.code")), countries, "code", "last_country")
    title = F.col("latest.title")
    return named.select(
        F.when(title.isNull() | (title == ""), F.lit("N/A")).otherwise(title).alias("last_title"),
        F.col("latest.id").alias("last_movie_id"),
        "last_country", "released_since_yesterday", "total_movies",
        thousands(F.col("total_movies")).alias("total_movies_text"),
        short_count(F.col("total_movies")).alias("total_movies_short"),
        F.coalesce(F.col("peak").cast("string"), F.lit("N/A")).alias("peak_year"))


def top_per_year(movies: DataFrame, as_of: dt.date,
                 excluded_ids: Sequence[int] = DEFAULT_EXCLUDED_IDS, k: int = 5) -> DataFrame:
    """The ``k`` most popular non-adult movies of each of the ten years before ``as_of``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so each task sends at most ``k`` rows per year however large a year is.
    """
    year = F.year("release_date")
    cand = non_adult(movies).where(year.between(as_of.year - 10, as_of.year - 1))
    if excluded_ids:
        cand = cand.where(~F.col("id").isin(list(excluded_ids)))
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("popularity"), F.asc("id"))
    ranked = (cand.select("title", first_element(F.col("origin_country")).alias("country_code"),
                          year.alias("year"), "id", "popularity")
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (ranked.select("title", "country_code", "year", F.col("rank").cast("int").alias("rank"), "id")
            .orderBy(F.desc("year"), "rank"))


def year_lists(top: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per year with its ranked entries (at most k per year) as a list."""
    named = with_country_name(top, countries, "country_code", "country")
    return (named.groupBy("year").agg(F.array_sort(F.collect_list(
        F.struct("rank", "title", "country", "id"))).alias("movies"))
            .orderBy(F.desc("year")))
