"""Date text validation and conversion.

Spark's own string-to-date cast accepts ``2020`` and ``2020-05`` and rejects
``2020/05/07``; the catalog's rule is stricter and different, so the shape is checked
with a pattern first and only a ``yyyy-mm-dd`` rebuild of the match is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid date text: four digits, a separator ('-', '/' or a space), one or two
# digits, the same separator, one or two digits, then optionally a space or 'T' and
# a time of day; surrounding white space is allowed.
DATE_TEXT_PATTERN = (
    r"^\s*(\d{4})([-/ ])(\d{1,2})\2(\d{1,2})"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?\s*$")


def text_to_date(text: Column) -> Column:
    """The DATE a text stands for, or NULL when it is not a valid calendar date."""
    year = F.regexp_extract(text, DATE_TEXT_PATTERN, 1)
    month = F.lpad(F.regexp_extract(text, DATE_TEXT_PATTERN, 3), 2, "0")
    day = F.lpad(F.regexp_extract(text, DATE_TEXT_PATTERN, 4), 2, "0")
    rebuilt = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(rebuilt, "yyyy-MM-dd"))


def as_date(value: Column, data_type: str) -> Column:
    """Convert a column to DATE: texts by the rule above, dates as they are."""
    if data_type == "date":
        return value
    if data_type.startswith("timestamp"):
        return F.to_date(value)
    return text_to_date(value.cast("string"))


def is_invalid_date_text(text: Column) -> Column:
    """Non-null text that is not a valid date ('' included)."""
    return text.isNotNull() & text_to_date(text).isNull()


def invalid_date_class(text: Column) -> Column:
    """The pattern class of an invalid date text; the first matching rule wins."""
    length = F.length(text)
    return (F.when(text == "", "Empty string")
            .when(text.startswith("0000"), "Starts with 0000")
            .when(text.like("%-%-%") & (length == 10), "Full format but invalid")
            .when(text.like("%-%") & (length < 10), "Partial date (YYYY-MM or similar)")
            .when(length == 4, "Year only")
            .otherwise("Other format"))
