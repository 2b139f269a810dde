"""Lookup responses as landed, one row per attempt series.

A key is (endpoint, id, season_number).  Keys are fetched again over time and some
rows land twice, so every reader first reduces a key to its latest row: greatest
``fetched_at``, then status 200 before others, then the greater payload text, then the
greater number of attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["endpoint", "id", "season_number"]


def latest_responses(responses: DataFrame, endpoint: str | None = None,
                     ids: DataFrame | None = None) -> DataFrame:
    """One row per key: its latest response.

    The greatest struct is a plain aggregate, so Spark combines rows map-side before the
    shuffle; a key fetched very often does not load one task with all its rows.  The
    struct starts with what orders the responses and holds each payload once.
    With ``ids`` (a frame with an ``id`` column, such as a worklist) only those ids'
    responses are read into the aggregate: the semi join runs before the shuffle, so
    a small worklist against a large response history shuffles only its own rows.
    """
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == endpoint)
    if ids is not None:
        responses = responses.join(ids.select("id"), "id", "left_semi")
    cols = [c for c in responses.columns if c not in KEY]
    order = ["fetched_at", (F.col("status") == 200).alias("_ok"), "payload", "attempts"]
    latest = responses.groupBy(*KEY).agg(
        F.max(F.struct(*order, *[c for c in cols if c not in ("fetched_at", "payload", "attempts")])).alias("r"))
    return latest.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in cols])


def ok_payloads(latest: DataFrame) -> DataFrame:
    """Latest responses that carry a usable payload."""
    return latest.where((F.col("status") == 200) & F.col("payload").isNotNull())
