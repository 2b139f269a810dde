"""Pack tokenised documents into training sequences by minimum bin slack.

Documents become pieces of at most one sequence length.  Only the number of pieces of each
length matters for packing, so the plan is made from that short histogram: take the longest
length left, find by subset sums over a bitset the lengths that fill the rest of the
sequence as far as possible, and remove that combination.  As the same choice would follow
until one of its lengths runs out, it is repeated that often in one step.  Pieces then take
their places in the plan by their rank among pieces of their length.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents, hash_slice, running_total, stored
from reelhouse.llm.token_counts import byte_letters

SEQUENCE = 4096
END = 1
#: Words, and parts of texts, whose ids a Python worker remembers in each of two generations.
REMEMBERED = 500_000


def word_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Remembered(dict):
    """Results of ``find`` by key.  When full, those not asked for since it was last full go."""

    def __init__(self, find):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str):
    """A function from text to its token ids, as 32-bit numbers.  A Python worker keeps it, and
    the ids it remembers, for its next tasks.

    White space always ends a word of this tokenizer and has no ids, so a text's ids are
    those of its parts in a row.  A part of letters and then punctuation goes straight to
    the word model; any other takes the tokenizer's whole way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = tokenizer.model
    written = {byte: letter for letter, byte in byte_letters().items()}
    # Marks that never belong to the word before them.  Signs of special tokens and the
    # apostrophe do, and two capitals whose lower case depends on more than themselves.
    marks = "!#$%&()*+,-./:;=?@[\\]^`{}~"
    other = re.compile("[\u0130\u03A3]")

    def word_ids(word: str) -> bytes:
        letters = word if word.isascii() else "".join(map(written.__getitem__, word.encode()))
        return array("I", [t.id for t in model.tokenize(letters)]).tobytes()

    def part_ids(part: str) -> bytes:
        word = part.rstrip(marks)
        after = part[len(word):]
        if word.isascii() and (word.isalpha() or not word) or (
                word.isalpha() and unicodedata.is_normalized("NFC", word) and not other.search(word)):
            return words[word.lower()] + words[after]
        return array("I", tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    words, parts = _Remembered(word_ids), _Remembered(part_ids)

    def encode(text: str) -> bytes:
        return b"".join(map(parts.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def _pieces(tokenizer_path: str, length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _encoder(tokenizer_path), array("I", [END]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start:start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return run


def _fill(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Lengths whose sum comes closest to ``room`` from below.

    Bit n of ``reached`` says that n can be summed; longer lengths are tried first and the
    search ends as soon as the room can be filled exactly.
    """
    reached, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        count, power = min(left[length], room // length), 1
        while count > 0:
            step = min(power, count)
            steps.append((length, step, reached))
            reached |= reached << length * step & mask
            count, power = count - step, power * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * step
            total -= length * step
    return chosen


def plan(counts: dict[int, int], room: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """Combinations of lengths and how often each is used, covering ``counts`` exactly."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left, reverse=True)
    made = []
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = [longest, *_fill(room - longest, lengths, left)]
        left[longest] += 1
        uses = Counter(chosen)
        times = min(left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        lengths = [length for length in lengths if left[length]]
        made.append((times, chosen))
    return made


def _places(made: list[tuple[int, list[int]]]) -> np.ndarray:
    """Columns of: length and first rank in one number, first rank, first sequence, uses per
    sequence, offset there.  They are sorted by the first row."""
    rows, ranks, sequence = [], Counter(), 0
    for times, chosen in made:
        offset = 0
        for length, uses in sorted(Counter(chosen).items(), reverse=True):
            rows.append((_key(length, ranks[length]), ranks[length], sequence, uses, offset))
            ranks[length] += uses * times
            offset += length * uses
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def _key(length, rank):
    return length * (1 << 46) + rank


def pack(docs: DataFrame, tokenizer_path: str, room: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A document
    is its token ids and the end id; one without text is the end id alone.  Rows that
    repeat a document are packed as often as they occur.
    """
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _pieces(tokenizer_path, room), "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan(counts, room)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy() - 1
            at = np.searchsorted(places.value[0], _key(length, rank), side="right") - 1
            _, first, sequence, uses, offset = places.value[:, at]
            batch["sequence_id"] = sequence + (rank - first) // uses
            batch["offset"] = offset + (rank - first) % uses * length
            yield batch.drop(columns="rank")

    order = F.xxhash64("doc_id", "piece")
    ranked = running_total(pieces.withColumn("one", F.lit(1)).withColumn("turn", order).withColumn("slice", hash_slice(order)),
                           ["length"], "slice", ["turn"], "one", "rank")
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*kept, "rank").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack(documents(spark, folder), word_bpe())
