"""Number formatting and rounding that follow the exact binary value of a double.

``format_number`` rounds half-even on the exact binary value (2.675 -> 2.67), unlike
``round``/``bround``, which round the shortest decimal text (2.675 -> 2.68).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, decimals: int) -> Column:
    """Text of ``value`` with ``decimals`` places, no grouping commas."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def round_binary(value: Column, decimals: int) -> Column:
    """``value`` rounded to the decimal nearest its exact binary value, ties to even."""
    return fixed(value, decimals).cast("double")


def popularity_edge_label(edge: Column) -> Column:
    """No decimals from 10 up, one below."""
    return F.when(edge >= 10, fixed(edge, 0)).otherwise(fixed(edge, 1))


def vote_edge_label(edge: Column) -> Column:
    return fixed(edge, 1)


def budget_edge_label(edge: Column) -> Column:
    """$NM from one million, $NK from one thousand, else $N; no decimals."""
    return (F.when(edge >= 1_000_000, F.concat(F.lit("$"), fixed(edge / 1_000_000, 0), F.lit("M")))
            .when(edge >= 1_000, F.concat(F.lit("$"), fixed(edge / 1_000, 0), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), fixed(edge, 0))))


def thousands(count: Column) -> Column:
    """An integer with commas between thousands: 1,234,567."""
    return F.format_number(count.cast("long"), 0)


def short_count(count: Column) -> Column:
    """1.23M from a million, 1.23K from a thousand, else the plain number."""
    return (F.when(count >= 1_000_000, F.concat(fixed(count / 1_000_000, 2), F.lit("M")))
            .when(count >= 1_000, F.concat(fixed(count / 1_000, 2), F.lit("K")))
            .otherwise(count.cast("string")))


def iso_utc(ts: Column) -> Column:
    """ISO text of a UTC wall-clock timestamp with a +00:00 suffix."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(whole, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(""),
                    F.lit("+00:00"))
