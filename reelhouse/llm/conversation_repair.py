"""Find faults in the structure of conversations and repair them with the cheapest edits.

A sound conversation is empty or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns may be kept, given another role,
deleted or inserted.  What an edit costs depends on a turn's role and fault only, so each
conversation is written as one letter per turn, and conversations of any wording share
their repairs:

1. Re-Pair replaces the most frequent pair of neighbouring symbols in all conversations by
   a new symbol, again and again.  This gives a small grammar of common stretches.
2. Each rule gets a transfer matrix: for a stretch entered in one state of the alternation
   and left in another, the least cost and the edits.  A rule's matrix is the min-plus
   product of those of its two symbols, and its edits are a rope of theirs.
3. A conversation is the product of the few symbols that are left of it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import running_total, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States of the alternation: nothing said, after the system, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SAID = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only turn that can be made up in a state leads to this one.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Turns whose letters are gathered at once, and turn numbers that are ordered at once.
STRETCH = 4096
#: The grammar stops growing at so many rules, or when no pair occurs so often.
MOST_RULES, LEAST_USES = 256, 16

WHITE = r"\x20\x09-\x0D"

#: By state on entry: (state on leaving, cost, edits), in the order of the edits as text.
#: Edits are a text or a pair of edits.  Inserted turns belong to the turn after them, so
#: the edits of one stretch never begin with all those of another way through it, and the
#: order of longer edits follows from the order of their parts.
Matrix = list[list[tuple[int, int, object]]]


def letter_matrix(letter: str) -> Matrix:
    """The edits of one turn: ``x`` must go, a capital is truncated, others are sound."""
    matrix = []
    for state in range(4):
        best, inserts, at = {}, 0, state
        while inserts <= 2:
            ways = [(at, DELETE, "D")]
            if letter != "x":
                extra = TRUNCATED if letter.isupper() else 0
                ways.append((NEXT[at], REROLE + extra, "R"))
                if (at, letter.lower()) in SAID:
                    ways.append((SAID[at, letter.lower()], KEEP + extra, "K"))
            for after, cost, edit in ways:
                way = cost + INSERT * inserts, "I" * inserts + edit
                best[after] = min(best.get(after, way), way)
            inserts, at = inserts + 1, NEXT[at]
        matrix.append(sorted(((after, *way) for after, way in best.items()), key=lambda way: way[2]))
    return matrix


def _through(row: list, matrix: Matrix) -> list:
    """Go on from the states in ``row`` through one more stretch."""
    best = {}
    for first, (middle, cost, edits) in enumerate(row):
        for second, (after, more, further) in enumerate(matrix[middle]):
            way = cost + more, first, second
            if after not in best or way < best[after][0]:
                best[after] = way, (edits, further)
    return [(after, way[0], edits) for after, (way, edits) in sorted(best.items(), key=lambda item: item[1][0][1:])]


def rule_matrices(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """Transfer matrices of all letters and, bottom-up, of all rules (pair, new symbol)."""
    matrices = {letter: letter_matrix(letter) for letter in "suaoSUAOx"}
    for pair, symbol in rules:
        left, right = (matrices[part] for part in pair)
        matrices[symbol] = [_through(row, right) for row in left]
    return matrices


def _written(edits: object) -> str:
    parts, left = [], [edits]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += reversed(part)
    return "".join(parts)


def cheapest_repair(letters: str, rules: list[tuple[str, str]], matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Least cost of a conversation and its edits, the first in ASCII order among equals."""
    for pair, symbol in rules:
        letters = letters.replace(pair, symbol)
    row = [(NOTHING, 0, "")]
    for symbol in letters:
        row = _through(row, matrices[symbol])
    ends = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    cost, _, edits = min((cost + INSERT * len(ends[state]), place, (edits, ends[state]))
                         for place, (state, cost, edits) in enumerate(row))
    return cost, _written(edits)


def shared_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """The Re-Pair grammar of all distinct ``letters``, as pairs and their new symbols.

    Each round counts the pairs of all conversations and replaces the most frequent one,
    and with it the next ones that share no symbol with those before them.
    """
    sequences, rules = stored(sequences.select("letters").distinct(), "turn-letters"), []
    while len(rules) < MOST_RULES:

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = Counter()
                for letters in batch["letters"]:
                    for pair, symbol in rules:
                        letters = letters.replace(pair, symbol)
                    for pair in set(map("".join, zip(letters, letters[1:]))):
                        found[pair] += letters.count(pair)
                yield pd.DataFrame(found.items(), columns=["pair", "uses"])

        pairs = (sequences.mapInPandas(count, "pair string, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
                 .where(F.col("uses") >= LEAST_USES).orderBy(F.desc("uses"), "pair").limit(MOST_RULES).collect())
        taken = set()
        for pair in (r["pair"] for r in pairs):
            if taken.isdisjoint(pair) and len(rules) < MOST_RULES:
                taken.update(pair)
                rules = [*rules, (pair, chr(0x4E00 + len(rules)))]
        if not taken:
            break
    return rules


def mark_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and its first fault.

    Returns ``who`` (a struct of conv_id), ``place`` (from 1), ``turn, role, text`` and
    ``fault``: ``blank`` without a visible character, ``duplicate`` when role and text
    occurred before, ``truncated`` when the last visible character ends no sentence, or
    null.  Turns are ordered by number, those without one first, then by role and text.
    Null roles and texts count as one space.  Rows without conv_id are one conversation.
    """
    said = turns.select(
        F.struct("conv_id").alias("who"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.lit(1).alias("one"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).alias("slice"))
    said = running_total(said, ["who"], "slice", ["turn", "role", "text"], "one", "place").withColumn(
        "wording", F.sha2(F.concat_ws(":", "role", "text"), 256))
    earliest = said.groupBy("who", "wording").agg(F.min("place").alias("earliest"))
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank")
             .when(F.col("place") > F.col("earliest"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated"))
    return said.join(earliest, ["who", "wording"]).select("who", "place", "turn", "role", "text", fault.alias("fault"))


def _letters(marked: DataFrame) -> DataFrame:
    """Per conversation one letter per turn, the roles' initials and the counts of faults."""
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))

    def joined(parts: str, text: str) -> Column:
        return F.array_join(F.transform(F.sort_array(parts), lambda p: p[text]), "")

    faults = ["blank", "duplicate", "truncated"]
    stretches = (marked.groupBy("who", F.floor(F.col("place") / STRETCH).alias("stretch"))
                 .agg(F.collect_list(F.struct("place", letter.alias("letter"), initial.alias("initial"))).alias("turns"),
                      *(F.count_if(F.col("fault") == f).alias(f) for f in faults))
                 .select("who", "stretch", joined("turns", "letter").alias("letters"), joined("turns", "initial").alias("initials"), *faults))
    return (stretches.groupBy("who").agg(F.collect_list(F.struct("stretch", "letters", "initials")).alias("parts"),
                                         *(F.sum(f).alias(f) for f in faults))
            .select("who", joined("parts", "letters").alias("letters"), joined("parts", "initials").alias("initials"), *faults))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair, from ``mark_faults``.

    Returns ``who, gaps`` (turn numbers left out), ``blank, duplicate, truncated, illegal``
    (neighbouring roles that may not follow each other), ``cost`` and ``audit``: a letter
    per edit, K keep, R give the other role, D delete, I insert an empty turn.  The audit
    has a letter per turn, so it fits in a row up to two billion turns.
    """
    numbers = (marked.where("turn is not null").groupBy("who", "turn").agg(F.first("turn").alias("n")).groupBy("who")
               .agg((F.max("n") - F.min("n") + 1 - F.count("n")).cast("long").alias("gaps")))
    letters = stored(_letters(marked), "turn-letters")
    rules = shared_rules(letters)
    matrices = rule_matrices(rules)

    @F.pandas_udf("cost long, audit string")
    def repair(texts: pd.Series) -> pd.DataFrame:
        known = {text: cheapest_repair(text, rules, matrices) for text in texts.unique()}
        return pd.DataFrame([known[text] for text in texts], columns=["cost", "audit"])

    legal = sum((F.length("initials") - F.length(F.replace("initials", F.lit(pair)))) / 2 for pair in ("su", "ua", "au"))
    return (letters.withColumn("repair", repair("letters")).join(numbers, "who", "left")
            .select("who", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
                    (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "repair.cost", "repair.audit"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each audit leaves: number, place of the old turn, role if it is new."""
    for batch in batches:
        audits = batch.column("audit").to_pylist()
        letters = np.frombuffer("".join(audits).encode(), "S1")
        owner = np.repeat(np.arange(len(audits)), list(map(len, audits)))

        def numbered(counted: np.ndarray) -> np.ndarray:
            total = np.cumsum(counted)
            starts = np.concatenate([[0], np.cumsum(list(map(len, audits)))])[:-1]
            return total - np.concatenate([[0], total])[starts][owner]

        left, old = letters != b"D", letters != b"I"
        line, place = numbered(left), numbered(old)
        with_system = np.bincount(owner, left, len(audits)).astype(int) % 2 == 1
        role = np.where((line - with_system[owner]) % 2 == 1, "user", "assistant").astype(object)
        role[letters == b"K"] = None
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id").take(pa.array(owner[left])), pa.array(line[left]),
            pa.array(place[left], mask=~old[left]), pa.array(role[left], pa.string())], ["conv_id", "line", "place", "role"])


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id, line`` (from 1), ``role, text``."""
    conv_id = plans.schema["who"].dataType["conv_id"].dataType.simpleString()
    edits = (plans.select("who.conv_id", "audit").mapInArrow(_edits, f"conv_id {conv_id}, line long, place long, role string")
             .select(F.struct("conv_id").alias("who"), "line", "place", F.col("role").alias("new_role")))
    return edits.join(marked.select("who", "place", "role", "text"), ["who", "place"], "left").select(
        "who.conv_id", "line", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation of lines that arrive in order."""
    digest, last, kind = None, None, None
    for batch in batches:
        ids, digests, kind = [], [], batch.schema.field("conv_id").type
        for conv_id, line, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line", "said"))):
            if line == 1:
                if digest:
                    ids.append(last)
                    digests.append(digest.hexdigest())
                digest, last = hashlib.sha256(said.encode()), conv_id
            else:
                digest.update(b"\n" + said.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text, per conversation.

    Returns ``conv_id``, the columns of ``plan_repairs`` and ``repaired_sha256``: the digest
    of ``role:text`` lines joined by line feeds, that of an empty text if no turn is left.
    A conversation's lines pass through its digest one batch at a time.
    """
    marked = stored(mark_faults(turns), "marked-turns")
    plans = stored(plan_repairs(marked), "repair-plans")
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    lines = repaired_turns(marked, plans).select("conv_id", "line", F.concat_ws(":", "role", "text").alias("said"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "line")
               .mapInArrow(_digests, f"conv_id {conv_id}, repaired_sha256 string")
               .select(F.struct("conv_id").alias("who"), "repaired_sha256"))
    return plans.join(digests, "who", "left").select(
        "who.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
