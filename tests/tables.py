"""Small stored tables that tests build."""

import datetime as dt
import json

from reelhouse.sources.schemas import SCHEMAS

FETCHED = dt.datetime(2026, 12, 31)


def store_table(spark, folder, name, rows):
    """Write ``rows`` (dicts; absent fields are NULL) as a stored table."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in rows], empty.schema).write.parquet(
        f"{folder}/{name}.parquet")


def response(endpoint, key, payload, status=200):
    return {"endpoint": endpoint, "id": key, "status": status, "attempts": 1, "fetched_at": FETCHED,
            "payload": None if payload is None else json.dumps(payload)}
