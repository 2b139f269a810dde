"""Catalog insights: genre trends, people across credit tables, crew department mix and
season coverage of shows.

Every count here is taken after a ``distinct`` on the full item key, so a credit
loaded twice counts once, and that ``distinct`` shuffles on the whole key rather than
on the person or movie alone: one person or one movie holding a large share of all
credit rows is spread over many tasks.  What is grouped per person or per movie
afterwards is one row per distinct item, combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.nested import nested_items
from reelhouse.operators.dashboard import non_adult

# A genre entry in the stored text: a Python literal (``'name': 'Drama'``, in double quotes
# when the name holds an apostrophe) or JSON (``"name":"Drama"``), as refreshes write it.
GENRE_NAME = r"""['"]name['"]: ?(?:'([^']*)'|"([^"]*)")"""


def genre_names(text: Column) -> Column:
    """Distinct genre names of a genres text; an empty array for '[]' or NULL."""
    single = F.regexp_extract_all(text, F.lit(GENRE_NAME), 1)
    double = F.regexp_extract_all(text, F.lit(GENRE_NAME), 2)
    # Texts with escapes need a full reader; the others are read without leaving the JVM.
    escaped = F.contains(text, F.lit("\\"))
    read = F.transform(nested_items(F.lit("genres"), F.when(escaped, text)), lambda item: item["name"])
    names = F.filter(F.when(escaped, read).otherwise(F.concat(single, double)), lambda n: n != "")
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def genre_trends(movies: DataFrame) -> DataFrame:
    """Per release year and genre of non-adult movies: movie rows, rows with votes and
    their mean vote average (NULL when none has a vote)."""
    rows = non_adult(movies).where(F.col("release_date").isNotNull()).select(
        F.year("release_date").alias("release_year"),
        F.explode(genre_names(F.col("genres"))).alias("genre"),
        "vote_average", "vote_count")
    voted = F.col("vote_count") > 0
    return rows.groupBy("release_year", "genre").agg(
        F.count("*").alias("movies"),
        F.count_if(voted).alias("voted_movies"),
        F.avg(F.when(voted, F.col("vote_average"))).alias("mean_vote_average"))


def _items(df: DataFrame, kinds: list[tuple[str, Column]]) -> DataFrame:
    """One (person_id, name, updated_at, kind, item) row per credit row and kind."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), c.cast("string").alias("item")) for k, c in kinds])
    return (df.where(F.col("person_id").isNotNull())
            .select("person_id", "name", "updated_at", F.explode(pairs).alias("ki"))
            .select("person_id", "name", "updated_at", "ki.kind", "ki.item"))


def person_credits(movie_cast: DataFrame, movie_crew: DataFrame, tv_cast: DataFrame,
                   tv_crew: DataFrame) -> DataFrame:
    """Per person: distinct movies and shows credited, distinct cast and crew credit
    ids, the movie crew departments held (sorted), and the latest non-NULL name."""
    items = (_items(movie_cast, [("movie", F.col("movie_id")), ("cast_credit", F.col("credit_id"))])
             .unionByName(_items(movie_crew, [("movie", F.col("movie_id")), ("crew_credit", F.col("credit_id")),
                                              ("department", F.col("department"))]))
             .unionByName(_items(tv_cast, [("show", F.col("tv_id")), ("cast_credit", F.col("credit_id"))]))
             .unionByName(_items(tv_crew, [("show", F.col("tv_id")), ("crew_credit", F.col("credit_id"))])))
    named = F.struct(F.col("name").isNotNull().alias("has"), F.col("updated_at").alias("ts"),
                     F.col("name").alias("name"))
    distinct = (items.where(F.col("item").isNotNull())
                .groupBy("person_id", "kind", "item").agg(F.max(named).alias("latest")))
    kind = F.col("kind")
    return distinct.groupBy("person_id").agg(
        F.max("latest").alias("latest"),
        F.count_if(kind == "movie").alias("movies"),
        F.count_if(kind == "show").alias("shows"),
        F.count_if(kind == "cast_credit").alias("cast_credits"),
        F.count_if(kind == "crew_credit").alias("crew_credits"),
        F.array_sort(F.collect_list(F.when(kind == "department", F.col("item")))).alias("departments"),
    ).select("person_id", F.col("latest.name").alias("name"), "movies", "shows", "cast_credits",
             "crew_credits", "departments")


def crew_department_mix(movie_crew: DataFrame) -> DataFrame:
    """Per movie and crew department: distinct pairs of crew credit and person (NULLs equal), the
    movie's distinct crew credits, and the department's share of them."""
    credits = (movie_crew.where(F.col("movie_id").isNotNull())
               .select("movie_id", "department", "credit_id", "person_id").distinct())
    per = credits.groupBy("movie_id", "department").agg(F.count("*").alias("crew_credits"))
    # One row per department of a movie reaches this window, so a partition stays small.
    movie = Window.partitionBy("movie_id")
    return (per.withColumn("movie_crew_credits", F.sum("crew_credits").over(movie))
            .withColumn("share", F.col("crew_credits") / F.col("movie_crew_credits")))


def season_coverage(shows: DataFrame, latest_seasons: DataFrame) -> DataFrame:
    """Per show row: seasons declared, those of them whose latest credit lookup
    succeeded (specials, season 0, and undeclared seasons don't count), the declared seasons still without one, and whether all are held."""
    landed = (latest_seasons.where((F.col("status") == 200) & F.col("season_number").isNotNull())
              .groupBy(F.col("id").alias("tv_id")).agg(F.collect_set("season_number").alias("seasons")))
    joined = shows.select(F.col("id").alias("tv_id"), "name", "number_of_seasons").join(landed, "tv_id", "left")
    declared = F.filter("seasons", lambda s: (s >= 1) & (F.col("number_of_seasons").isNull() | (s <= F.col("number_of_seasons"))))
    held = F.coalesce(F.size(declared), F.lit(0)).cast("long")
    return joined.select(
        "tv_id", "name", "number_of_seasons", held.alias("seasons_landed"),
        # greatest() skips NULLs, so an unknown season count is kept NULL by hand.
        F.when(F.col("number_of_seasons").isNotNull(),
               F.greatest(F.col("number_of_seasons") - held, F.lit(0.0))).alias("seasons_missing"),
        (held >= F.col("number_of_seasons")).alias("complete"))


def person_profile_drift(credits: dict[str, DataFrame]) -> DataFrame:
    """Names and genders of people who have more than one of them in the credit tables.

    One row per person, drifting field and value, with when it was first and last inserted
    and the tables that hold it.  NULL values and people without an id don't count.
    """
    fields = F.array(F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
                     F.struct(F.lit("gender").alias("field"), F.col("gender").cast("string").alias("value")))
    rows = reduce(DataFrame.union, [
        df.where(F.col("person_id").isNotNull()).select("person_id", F.explode(fields).alias("f"), "inserted_at",
                                                       F.lit(table).alias("table_name"))
        for table, df in credits.items()])
    values = rows.where(F.col("f.value").isNotNull()).groupBy("person_id", "f.field", "f.value").agg(
        F.min("inserted_at").alias("first_seen"), F.max("inserted_at").alias("last_seen"),
        F.array_sort(F.collect_set("table_name")).alias("tables"))
    # Distinct values of one person and field: few rows, however many credits there are.
    held = F.count("*").over(Window.partitionBy("person_id", "field"))
    return values.withColumn("held", held).where("held > 1").drop("held")
