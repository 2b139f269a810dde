"""Declared schemas of the catalog tables, as Spark DDL.

Every read goes through these schemas so that types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MOVIES = (
    "id BIGINT, adult BOOLEAN, belongs_to_collection STRING, budget BIGINT, "
    "genres STRING, homepage STRING, imdb_id STRING, origin_country ARRAY<STRING>, "
    "original_language STRING, original_title STRING, popularity DOUBLE, "
    "production_companies STRING, production_countries STRING, release_date DATE, "
    "revenue BIGINT, runtime INT, spoken_languages STRING, status STRING, "
    "title STRING, vote_average DOUBLE, vote_count INT, "
    "inserted_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")

TV_SHOWS = (
    "id BIGINT, name STRING, episode_run_time ARRAY<STRING>, in_production BOOLEAN, "
    "popularity INT, last_air_date STRING, number_of_episodes DOUBLE, "
    "number_of_seasons DOUBLE, origin_country ARRAY<STRING>, "
    "production_countries STRING, status STRING, type STRING, "
    "inserted_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")

MOVIE_CAST = (
    "movie_id BIGINT, person_id BIGINT, name STRING, credit_id STRING, "
    "character STRING, cast_order INT, gender INT, profile_path STRING, "
    "known_for_department STRING, popularity DOUBLE, original_name STRING, "
    "cast_id BIGINT, inserted_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
    "surrogate_key STRING")

MOVIE_CREW = (
    "movie_id BIGINT, person_id BIGINT, name STRING, credit_id STRING, gender INT, "
    "known_for_department STRING, popularity DOUBLE, adult BOOLEAN, "
    "department STRING, job STRING, inserted_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ, surrogate_key STRING")

TV_CREDITS = (
    "tv_id BIGINT, person_id BIGINT, name STRING, credit_id STRING, "
    "character STRING, cast_order INT, gender INT, profile_path STRING, "
    "known_for_department STRING, popularity DOUBLE, original_name STRING, "
    "roles STRING, total_episode_count INT, cast_id BIGINT, "
    "inserted_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, surrogate_key STRING")

LAST_UPDATES = (
    "table_name STRING, last_run TIMESTAMP_NTZ, inserted_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ, surrogate_key STRING")

LEGACY_MOVIES = "id BIGINT, title STRING, release_date STRING"

EXPORT_LINES = "file_name STRING, line_no BIGINT, line STRING"

API_RESPONSES = (
    "endpoint STRING, id BIGINT, season_number INT, status INT, attempts INT, "
    "payload STRING, fetched_at TIMESTAMP_NTZ")

FETCH_LEDGER = "step STRING, id BIGINT, status INT, recorded_at TIMESTAMP_NTZ"

COUNTRIES = "code STRING, name STRING"

SCHEMAS: dict[str, str] = {
    "movies": MOVIES,
    "tv_shows": TV_SHOWS,
    "movie_cast": MOVIE_CAST,
    "movie_crew": MOVIE_CREW,
    "tv_show_cast": TV_CREDITS,
    "tv_show_crew": TV_CREDITS,
    "tv_show_cast_crew": TV_CREDITS,
    "last_updates": LAST_UPDATES,
    "legacy_movies": LEGACY_MOVIES,
    "export_lines": EXPORT_LINES,
    "api_responses": API_RESPONSES,
    "fetch_ledger": FETCH_LEDGER,
    "countries": COUNTRIES,
}

# The seven tables the refresh creates when absent.
CORE_TABLES = ["movies", "tv_shows", "movie_cast", "movie_crew", "tv_show_cast",
               "tv_show_crew", "last_updates"]

# The twelve stored tables of a catalog folder.
STORED_TABLES = ["movies", "tv_shows", "movie_cast", "movie_crew", "tv_show_cast",
                 "tv_show_crew", "legacy_movies", "export_lines", "api_responses",
                 "fetch_ledger", "last_updates", "countries"]

# The four credit tables and the column holding their parent id.
CREDIT_PARENTS = {
    "movie_cast": "movie_id",
    "movie_crew": "movie_id",
    "tv_show_cast": "tv_id",
    "tv_show_crew": "tv_id",
}

# Which catalog table each credit table hangs off.
CREDIT_CATALOG = {
    "movie_cast": "movies",
    "movie_crew": "movies",
    "tv_show_cast": "tv_shows",
    "tv_show_crew": "tv_shows",
}


def struct_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def columns_of(name: str) -> list[str]:
    return struct_of(name).fieldNames()
