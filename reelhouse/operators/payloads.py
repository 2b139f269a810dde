"""Flatten landed lookup payloads (service JSON) into catalog-shaped rows.

Payloads are parsed with ``from_json`` against declared schemas.  Nested values the
catalog keeps as text (genres, companies, roles, ...) are declared as STRING, which
makes Spark return the value's own JSON text; a field of the wrong JSON type reads as
NULL without losing the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import text_to_date
from reelhouse.functions.text import blank_to_null, surrogate_key

MOVIE_DETAILS_SCHEMA = (
    "id BIGINT, adult BOOLEAN, belongs_to_collection STRING, budget DECIMAL(38,6), genres STRING, "
    "homepage STRING, imdb_id STRING, origin_country STRING, original_language STRING, "
    "original_title STRING, popularity DOUBLE, production_companies STRING, "
    "production_countries STRING, release_date STRING, revenue DECIMAL(38,6), runtime DECIMAL(38,6), "
    "spoken_languages STRING, status STRING, title STRING, vote_average DOUBLE, vote_count DECIMAL(38,6)")

TV_DETAILS_SCHEMA = (
    "id BIGINT, name STRING, episode_run_time ARRAY<STRING>, in_production BOOLEAN, "
    "popularity DOUBLE, last_air_date STRING, number_of_episodes DOUBLE, "
    "number_of_seasons DOUBLE, origin_country ARRAY<STRING>, production_countries STRING, "
    "status STRING, type STRING, seasons ARRAY<STRUCT<season_number: INT, air_date: STRING>>")

_MEMBER_FIELDS = (
    "id: BIGINT, name: STRING, credit_id: STRING, character: STRING, `order`: INT, "
    "cast_order: INT, gender: INT, profile_path: STRING, known_for_department: STRING, "
    "popularity: DOUBLE, original_name: STRING, cast_id: BIGINT, adult: BOOLEAN, "
    "department: STRING, job: STRING, total_episode_count: INT, roles: STRING")

CREDITS_SCHEMA = f"cast ARRAY<STRUCT<{_MEMBER_FIELDS}>>, crew ARRAY<STRUCT<{_MEMBER_FIELDS}>>"

ROLES_SCHEMA = "ARRAY<STRUCT<credit_id: STRING, character: STRING, episode_count: INT>>"

# Known departments kept in the show credit table built from the cast.
CREATIVE_DEPARTMENTS = ["Editing", "Creator", "Production", "Writing", "Directing", "Acting"]

CREW_LIMIT = 50


def _list_of_text(raw: Column) -> Column:
    """A value read as its JSON text, kept as an array only when it is a list of strings."""
    kind = F.schema_of_variant(F.try_parse_json(raw))
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.from_json(raw, "ARRAY<STRING>"))


def _whole(field: str, kind: str) -> Column:
    """A number of the payload as an integer, also when written like 95.0 or 1e6."""
    value = F.col(f"p.{field}")
    return F.when(value == F.floor(value), value.try_cast(kind)).alias(field)


def movie_details_rows(latest: DataFrame) -> DataFrame:
    """One catalog-shaped movie row per 200 response: ``request_id`` plus the payload's
    21 attributes (its own ``id`` may differ from the requested one)."""
    p = F.from_json(F.col("payload"), MOVIE_DETAILS_SCHEMA)
    parsed = latest.select(F.col("id").alias("request_id"), p.alias("p"), "fetched_at")
    return parsed.select(
        "request_id", "p.id", "p.adult", "p.belongs_to_collection", _whole("budget", "bigint"), "p.genres",
        "p.homepage", "p.imdb_id",
        _list_of_text(F.col("p.origin_country")).alias("origin_country"),
        "p.original_language", "p.original_title", "p.popularity", "p.production_companies",
        "p.production_countries",
        text_to_date(F.col("p.release_date")).alias("release_date"),
        _whole("revenue", "bigint"), _whole("runtime", "int"), "p.spoken_languages", "p.status", "p.title",
        "p.vote_average", _whole("vote_count", "int"), "fetched_at")


def tv_details_rows(latest: DataFrame) -> DataFrame:
    """One catalog-shaped show row per 200 response, plus its seasons."""
    p = F.from_json(F.col("payload"), TV_DETAILS_SCHEMA)
    parsed = latest.select(F.col("id").alias("request_id"), p.alias("p"), "fetched_at")
    return parsed.select(
        "request_id", "p.id", "p.name", "p.episode_run_time", "p.in_production",
        F.bround(F.col("p.popularity"), 0).try_cast("int").alias("popularity"),
        blank_to_null(F.col("p.last_air_date")).alias("last_air_date"),
        "p.number_of_episodes", "p.number_of_seasons", "p.origin_country",
        "p.production_countries", "p.status", "p.type", "p.seasons", "fetched_at")


def latest_season(details: DataFrame) -> DataFrame:
    """Per show, the numbered season with the greatest (air date text or '', number).

    ``details`` is ``tv_details_rows`` output.  The choice is made inside each row
    with array functions, so it needs no shuffle.
    """
    numbered = F.filter("seasons", lambda s: s["season_number"].isNotNull())
    keyed = F.transform(numbered, lambda s: F.struct(
        F.coalesce(s["air_date"], F.lit("")).alias("k"), s["season_number"].alias("season_number"),
        s["air_date"].alias("air_date")))
    best = F.array_max(keyed)
    return (details.select(F.col("request_id").alias("tv_id"), best.alias("best"))
            .where(F.col("best").isNotNull())
            .select("tv_id", "best.season_number", "best.air_date"))


def _members(latest: DataFrame, field: str, limit: int | None, parent: str,
             keep: list[str] = ()) -> DataFrame:
    members = F.from_json(F.col("payload"), CREDITS_SCHEMA)[field]
    if limit is not None:
        members = F.slice(members, 1, limit)
    return latest.select(F.col("id").alias(parent), *keep, F.posexplode(members).alias("position", "m"))


def movie_cast_rows(latest: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every cast element of each 200 credit response, in array order; ``keep`` names
    response columns to carry along."""
    rows = _members(latest, "cast", None, "movie_id", keep)
    return rows.select(*keep,
        "movie_id", F.col("position").cast("int"), F.col("m.id").alias("person_id"), "m.name",
        "m.credit_id", "m.character", F.col("m.order").alias("cast_order"), "m.gender",
        "m.profile_path", "m.known_for_department", "m.popularity", "m.original_name", "m.cast_id",
        surrogate_key(F.col("movie_id"), F.col("m.id"), F.col("m.credit_id")).alias("surrogate_key"))


def movie_crew_rows(latest: DataFrame, limit: int | None = CREW_LIMIT) -> DataFrame:
    """The first ``limit`` crew elements of each 200 credit response, or all when it is None."""
    rows = _members(latest, "crew", limit, "movie_id")
    return rows.select(
        "movie_id", F.col("position").cast("int"), F.col("m.id").alias("person_id"), "m.name",
        "m.credit_id", "m.gender", "m.known_for_department", "m.popularity", "m.adult",
        "m.department", "m.job",
        surrogate_key(F.col("movie_id"), F.col("m.id"), F.col("m.credit_id")).alias("surrogate_key"))


def _role_fallback(value: Column, roles: Column, field: str) -> Column:
    """The member's value, or the first role's when it is NULL or '' and roles exist."""
    return F.when((value.isNull() | (value == "")) & (F.size(roles) > 0),
                  F.get(roles, 0)[field]).otherwise(value)


def season_member_rows(season_latest: DataFrame, field: str, limit: int | None) -> DataFrame:
    """Season credit elements with the role fallbacks applied.

    ``season_latest`` holds the chosen season_credits response per show (``id`` is
    the show).  ``field`` is 'cast' or 'crew'.
    """
    rows = _members(season_latest, field, limit, "tv_id")
    roles = F.from_json(F.col("m.roles"), ROLES_SCHEMA)
    with_roles = rows.select("tv_id", "position", "m", roles.alias("roles"))
    credit_id = _role_fallback(F.col("m.credit_id"), F.col("roles"), "credit_id")
    episodes = F.aggregate("roles", F.lit(0), lambda acc, r: acc + F.coalesce(r["episode_count"], F.lit(0)))
    return with_roles.select(
        "tv_id", F.col("position").cast("int"), F.col("m.id").alias("person_id"), "m.name",
        credit_id.alias("credit_id"),
        _role_fallback(F.col("m.character"), F.col("roles"), "character").alias("character"),
        F.coalesce(F.col("m.order"), F.col("m.cast_order")).alias("cast_order"), "m.gender",
        "m.profile_path", "m.known_for_department", "m.popularity", "m.original_name",
        F.when(F.size("roles") > 0, F.col("m.roles")).alias("roles"),
        F.coalesce(F.col("m.total_episode_count"),
                   F.when(F.size("roles") > 0, episodes)).cast("int").alias("total_episode_count"),
        F.coalesce(F.col("m.cast_id"), F.col("m.id")).alias("cast_id"),
        surrogate_key(F.col("tv_id"), F.col("m.id"), credit_id).alias("surrogate_key"))


def season_responses(latest_details: DataFrame, latest_seasons: DataFrame) -> DataFrame:
    """Per show, its latest-season choice joined to that season's latest credit
    response (any status).  Both sides hold one row per show, so the join is 1:1."""
    details = tv_details_rows(latest_details.where((F.col("status") == 200) & F.col("payload").isNotNull()))
    chosen = latest_season(details)
    credits = latest_seasons.select(F.col("id").alias("tv_id"), "season_number", "status", "payload",
                                    "attempts", "fetched_at")
    return chosen.join(credits, ["tv_id", "season_number"], "left")


def backfill_patch(season_ok: DataFrame, shows: DataFrame) -> DataFrame:
    """Repair values per (show, person) from the chosen season's cast; a person listed
    twice takes the last element whole."""
    target = season_ok.join(shows.select("tv_id").distinct(), "tv_id", "left_semi")
    members = season_member_rows(target.withColumnRenamed("tv_id", "id"), "cast", None) \
        .where(F.col("person_id").isNotNull())
    last = members.groupBy("tv_id", "person_id").agg(F.max_by(
        F.struct("credit_id", "character", "cast_order", "cast_id"), "position").alias("v"))
    return last.select("tv_id", "person_id", "v.credit_id", "v.character", "v.cast_order", "v.cast_id")
