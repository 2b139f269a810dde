"""Render conversations as training text, with a mask of what the model should learn.

A user turn is ``[INST] text [/INST]``, an assistant turn ``<s>text</s>`` and a turn of any
other role ``<<role>>text<</>>``.  A turn is first rendered as it is and parsed again.  If
the parse differs from the turn, its text holds something the grammar claims; it is then
rendered with those characters escaped, under an opening marker that says so.  The finished
conversation is parsed once more and must equal its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a text must not hold when its turn is escaped, and how it is written instead.
ESCAPES = {"~": "~0", "[": "~1", "<": "~2", ">": "~3"}

#: Opening marker, text, closing marker.
TURN = r"(?s)(\[INST~?\] |<s~?>|<<[^>]*>>)(.*?)( \[/INST\]|</s>|<</>>)"


def _escape(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _render(role: Column, text: Column, escaped: bool) -> Column:
    mark, wrap = ("~", _escape) if escaped else ("", lambda c: c)
    return (F.when(role == "user", F.concat(F.lit(f"[INST{mark}] "), wrap(text), F.lit(" [/INST]")))
            .when(role == "assistant", F.concat(F.lit(f"<s{mark}>"), wrap(text), F.lit("</s>")))
            .otherwise(F.concat(F.lit(f"<<{mark}"), wrap(role), F.lit(">>"), wrap(text), F.lit("<</>>"))))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    opening = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    bodies = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))

    def turn(mark: Column, body: Column) -> Column:
        escaped = mark.isin("[INST~] ", "<s~>") | mark.startswith("<<~")
        name = F.regexp_replace(mark, r"^<<~?|>>$", "")
        role = (F.when(mark.startswith("[INST"), "user").when(mark.startswith("<s"), "assistant")
                .otherwise(F.when(escaped, _unescape(name)).otherwise(name)))
        return F.struct(role.alias("role"), F.when(escaped, _unescape(body)).otherwise(body).alias("text"))

    return F.zip_with(opening, bodies, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, spans, turns``.

    ``spans`` has the ``start`` (from 1) and ``length`` of each assistant text in
    ``formatted``, markers excluded; ``turns`` is what a parse of ``formatted`` gives.
    Turns are ordered by turn number, those without one first, then by role and text.
    Null roles and texts count as empty.  Repeated rows are repeated turns.  Turns are
    rendered before they are gathered; a conversation ends up as one text and so must fit
    in one row.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    raw = _render(F.col("role"), F.col("text"), False)
    whole = F.array(F.struct("role", "text"))
    said = said.withColumn("raw", raw).withColumn(
        "shown", F.when(parse(F.col("raw")) == whole, F.col("raw"))
        .otherwise(_render(F.col("role"), F.col("text"), True))).drop("raw")
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = (said.withColumn("place", F.row_number().over(line))
            .withColumn("end", F.sum(F.length("shown")).over(line.rowsBetween(Window.unboundedPreceding, 0))))
    opening = F.length(F.regexp_extract("shown", r"^<s~?>", 0))
    span = F.struct("place", (F.col("end") - F.length("shown") + opening + 1).alias("start"),
                    (F.length("shown") - opening - len("</s>")).alias("length"))
    gathered = said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "shown", "role", "text"))).alias("all"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("spans"))
    done = gathered.select(
        "conv_id", F.array_join("all.shown", "").alias("formatted"),
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("spans"),
        F.transform("all", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    parsed = done.withColumn("turns", parse(F.col("formatted")))
    return parsed.select("conv_id", "formatted", "spans", F.when(
        F.col("turns") == F.col("source"), F.col("turns"))
        .otherwise(F.raise_error(F.concat(F.lit("conversation does not survive its format: "), F.col("conv_id").cast("string"))))
        .alias("turns"))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """What the spans of a formatted conversation cover, as it was before escaping.

    The character before the end of an opening marker says whether its text is escaped.
    """
    def text(span: Column) -> Column:
        covered = F.substring(formatted, span["start"], span["length"])
        return F.when(F.substring(formatted, span["start"] - 2, F.lit(1)) == "~", _unescape(covered)).otherwise(covered)

    return F.transform(spans, text)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (the assistant texts under the mask) and
    ``formatted_chars``.
    """
    done = format_conversations(turns)
    masked = F.array_join(learned_texts(F.col("formatted"), F.col("spans")), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("masked", masked).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
