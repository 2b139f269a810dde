"""A kept table of the newest response per lookup.

``api_responses`` only grows, by one folder per delivery.  The kept table takes in each
delivery once, whatever order they come in, and a response never replaces one that was
fetched later.  Steps of a lasting catalog read it instead of the whole history.

A delivery is reduced to its newest responses and added to the kept table.  Readers pass
over superseded rows, which are taken out once the added rows outgrow the others.  So the
table is written anew each time it has doubled, and not with every delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.sources import files
from reelhouse.sources.catalog import Catalog
from reelhouse.sources.responses import latest_responses
from reelhouse.sources.schemas import API_RESPONSES

KEPT, TAKEN = "_latest_lookups", "_taken_deliveries"


def take_deliveries(cat: Catalog) -> DataFrame:
    """Bring the kept table up to date and return it, one row per lookup.

    Only deliveries that are new and the kept table are read.  A delivery is noted after it
    was taken in; if the run stops in between, it is taken in again, which changes nothing.
    If a delivery noted before is gone, the history was replaced, and the kept table is made
    anew.
    """
    deliveries = cat.paths("api_responses")
    taken = {r["path"] for r in cat.read(TAKEN).collect()} if cat.has(TAKEN) else set()
    if not taken <= set(deliveries) or not cat.has(KEPT):
        cat.replace(KEPT, cat.spark.createDataFrame([], API_RESPONSES))
        cat.replace(TAKEN, cat.spark.createDataFrame([], "path STRING"))
        taken = set()
    for path in deliveries:
        if path not in taken:
            cat.append(KEPT, latest_responses(cat.spark.read.schema(API_RESPONSES).parquet(path)))
            cat.append(TAKEN, cat.spark.createDataFrame([(path,)], "path STRING"))
            _tidy(cat)
    return latest_responses(cat.read(KEPT))


def _tidy(cat: Catalog) -> None:
    """Write the kept table anew, one row per lookup, once most of it was added since the last time."""
    first, *added = [files.size(cat.spark, path) for path in cat.paths(KEPT)]
    if len(added) > 1 and sum(added) > first:
        cat.replace(KEPT, latest_responses(cat.read(KEPT)))


def lookups(cat: Catalog) -> DataFrame:
    """Responses to pick the latest from: the kept table if the catalog has one, else all."""
    if not cat.has(KEPT):
        return cat.read("api_responses")
    take_deliveries(cat)
    return cat.read(KEPT)
