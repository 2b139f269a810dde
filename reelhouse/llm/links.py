"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` for every id in ``links`` (``a``, ``b``); the smallest id names it.

    Each round sends every node the smallest id among its neighbours and then links nodes
    to that id instead, first those above the node and then those below.  Paths shorten by
    about half per round, until every node is linked to its component's smallest id alone.
    Minima are combined inside tasks, so a node with very many links is no burden.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "components")
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = stored(above.where("u <> v").distinct(), "components")
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        after = stored(below.select("e.*").where("u <> v").distinct(), "components")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.groupBy(F.col("u").alias("doc_id")).agg(F.min("v").alias("component")).union(
                after.select(F.col("v").alias("doc_id"), F.col("v").alias("component")).distinct())
        links = after
