"""Document fingerprints: a hash tree over sections, paragraphs and phrases, as text.

``root|section;section`` lists the tree in order: paragraphs of a section are parted by
commas, and a paragraph is the row of its phrases' short hashes.  A section ends at a blank
line, a paragraph at a line end, and a phrase after four words or at punctuation, so that an
insertion moves phrase ends only as far as the next punctuation mark.  Equal roots mean equal
texts; where roots differ, the branches that differ locate the edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to four words with the space after them, fewer if one ends in punctuation.
PHRASE = r"\s+|(?:[^\s]*+(?<![.,;:!?])\s++){0,3}[^\s]++\s*+"

#: Hex digits of a phrase's hash.
DIGITS = 6


def _phrases(paragraph: Column) -> Column:
    def short(phrase: Column) -> Column:
        return F.right(F.concat(F.lit("0" * DIGITS), F.hex(F.xxhash64(phrase))), F.lit(DIGITS))

    return F.array_join(F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), short), "")


def tree(text: Column) -> Column:
    """The branches of a text's tree; null counts as empty."""
    def section(part: Column) -> Column:
        return F.array_join(F.transform(F.split(part, "\n"), _phrases), ",")

    return F.array_join(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section), ";")


def fingerprint(text: Column) -> Column:
    """Root and branches of a text's tree.

    The root is the SHA-256 of the section digests, which are those of their paragraphs'
    digests; a paragraph's digest covers its text.
    """
    def paragraph(part: Column) -> Column:
        return F.sha2(part, 256)

    def section(part: Column) -> Column:
        return F.sha2(F.array_join(F.transform(F.split(part, "\n"), paragraph), ","), 256)

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return F.concat(F.sha2(F.array_join(sections, ";"), 256), F.lit("|"), tree(text))


def _leaves(mark: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(mark, "|", -1), F.lit(f"[0-9A-F]{{{DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprints have in common, from 0 to 1.

    It is 1 for equal fingerprints, those of empty texts included.
    """
    common = F.size(F.array_intersect(_leaves(a), _leaves(b)))
    return F.when(a == b, 1.0).otherwise(
        F.coalesce(F.try_divide(2.0 * common, F.size(_leaves(a)) + F.size(_leaves(b))), F.lit(0.0)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """``section, paragraph`` (from 0) of the branches of ``a`` that ``b`` lacks there."""
    def branches(mark: Column) -> Column:
        return F.transform(F.split(F.substring_index(mark, "|", -1), ";"), lambda s: F.split(s, ","))

    other = branches(b)

    def section(own: Column, at: Column) -> Column:
        return F.filter(F.transform(own, lambda p, n: F.when(
            ~F.get(F.get(other, at), n).eqNullSafe(p), F.struct(at.alias("section"), n.alias("paragraph")))), lambda x: x.isNotNull())

    return F.flatten(F.transform(branches(a), section))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and hold it against its ``edited`` and its ``next`` text.

    Other columns are kept.  Adds ``fingerprint, edited_fingerprint, near_edited,
    near_next`` in place of the three texts; null texts count as empty.
    """
    marked = rows.withColumns({"fingerprint": fingerprint(F.col("text")), "edited_fingerprint": fingerprint(F.col("edited")),
                               "_next": fingerprint(F.col("next"))}).drop("text", "edited", "next")
    return marked.withColumns({"near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
                               "near_next": likeness(F.col("fingerprint"), F.col("_next"))}).drop("_next")
