"""Key and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Parts joined by '-', a NULL part as empty text: (1, NULL, 'x') gives '1--x'."""
    return F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL; anything else is kept."""
    return F.when(text != "", text)


def first_element(values: Column) -> Column:
    """First element of an array; NULL when the array is NULL or empty."""
    return F.try_element_at(values, F.lit(1))


def is_blank_title(text: Column) -> Column:
    """NULL or exactly empty; padded text is not blank."""
    return text.isNull() | (text == "")
