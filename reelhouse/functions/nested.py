"""Nested movie attributes that the catalog keeps as text.

Older rows hold Python literals (``[{'id': 18, 'name': 'Drama'}]``), refreshed rows JSON.
Python's own literal syntax has escapes and quoting rules that no built-in Spark function
reads, so texts are parsed in Python, one at a time.
"""

from __future__ import annotations

import ast
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Nested columns of ``movies`` and the member that identifies an object in each.
ID_MEMBER = {
    "belongs_to_collection": "id",
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
}


def read_value(text: str) -> object:
    """The value that a JSON text or Python literal states; ValueError if it is neither."""
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError) as exc:
        raise ValueError("neither JSON nor a Python literal") from exc


def _member_text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, default=str)
    # Escaped surrogate pairs become one character; Arrow refuses surrogates left alone.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _items(field: str, text: str | None) -> list[tuple[str | None, str | None]] | None:
    if text is None:
        return None
    try:
        value = read_value(text)
    except ValueError:
        return None
    if field == "belongs_to_collection" and isinstance(value, dict):
        value = [value]
    elif field == "belongs_to_collection" and value != []:
        return None
    if not isinstance(value, list) or not all(isinstance(item, dict) for item in value):
        return None
    return [(_member_text(item.get(ID_MEMBER[field])), _member_text(item.get("name"))) for item in value]


def nested_items(field: Column, text: Column) -> Column:
    """Objects (``item_id, name``) in the text of a nested column; NULL when it can't be read.

    A collection is one object, the other columns are lists of objects.
    """
    return F.udf(_items, "array<struct<item_id: string, name: string>>", useArrow=True)(field, text)
