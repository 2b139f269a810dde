"""Byte-pair encoding and decoding with an automaton over tokens.

The automaton accepts the token sequences that byte-pair merging can produce, and no
others.  It starts with one state and an arc for each byte.  Each merge of ``u`` and ``v``
into ``w`` then changes it by one gadget: the state after ``u`` becomes one of its own,
which loses the arc ``v``; wherever ``u`` could be said, ``w`` can be said too, and it leads
to where ``v`` led.  As a state differs from the one it was copied from by one lost arc,
only that arc is kept, with the number of the merge.

Any text has exactly one path through the automaton, and so has each of its beginnings.  To
read bytes, all arcs that may be under way are followed at once.  The sets of them are the
states of a deterministic automaton over bytes, whose table is filled as texts need it.  A
word is then read by one look-up per byte, and the last token of each beginning gives its
path.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents
from reelhouse.llm.token_counts import byte_letters

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Marks that are a word of their own after letters.
MARKS = "!#$%&()*+,-./:;=?@[]{}"

#: Texts whose tokens a worker remembers in each of two generations, and their greatest length.
REMEMBERED, LONGEST = 200_000, 64
#: Sets of arcs that the table of transitions holds before it starts anew.
MOST_SETS = 160_000

#: Marks a token that no merge made, and the time after the last merge.
NONE, EVER = -1, 1 << 40
#: The bits of an arc under way that name the token before it.
AFTER = (1 << 24) - 1


class Remembered(dict):
    """Results of ``find`` by text.  When full, those not asked for since it was last full go."""

    def __init__(self, find):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.find(text)
        if len(text) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


class Automaton:
    """The arcs of a merge list, and the transitions between sets of arcs under way.

    ``lost`` maps a token and the arc that the state after it lost to the number of that
    merge; ``parts`` has the two tokens that each was made of and ``born`` its merge.
    """

    def __init__(self, labels: list[bytes | None], merges: Iterable[tuple[int, int, int]]):
        self.lost: dict[int, int] = {}
        self.parts, self.born = [(NONE, NONE)] * len(labels), [NONE] * len(labels)
        self.sizes = [len(label or b"") for label in labels]
        spoken = {token for token, size in enumerate(self.sizes) if size == 1}
        for time, (left, right, made) in enumerate(merges):
            if made in spoken:
                raise ValueError(f"two merges make the token {made}")
            if left in spoken and right in spoken and self._follows(left, right):
                spoken.add(made)
            self.parts[made], self.born[made] = (left, right), time
            self.lost[left << 32 | right] = time
        #: Labels as a trie: children by ``node << 8 | byte``, the token that ends at a node.
        self.children: dict[int, int] = {}
        self.ends, self.inner = [NONE], {0}
        for token in spoken:
            node = 0
            for byte in labels[token]:
                if node << 8 | byte not in self.children:
                    self.children[node << 8 | byte] = len(self.ends)
                    self.ends.append(NONE)
                    self.inner.add(node)
                node = self.children[node << 8 | byte]
            self.ends[node] = token
        self._forget()

    def _forget(self) -> None:
        """Start the table anew with the set of arcs at the beginning of a word."""
        self.sets, self.last, self.table = [(0,)], [NONE], {}
        self.numbers = {self.sets[0]: 0}

    def _follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has the arc ``token``.

        Until ``last`` was made, its state was that of its right part, and the arc was that of
        the token's left part.  It is lost if any of these lost it at such a time.
        """
        start, start_until = token, EVER
        while start != NONE:
            end, end_until = last, EVER
            while end != NONE:
                time = self.lost.get(end << 32 | start)
                if time is not None and time < end_until and time <= start_until:
                    return False
                end, end_until = self.parts[end][1], self.born[end]
            start, start_until = self.parts[start][0], self.born[start]
        return True

    def _advance(self, number: int, byte: int) -> int:
        """The set of arcs after one more byte, and in ``last`` the token that ends there.

        An arc under way is a node of the trie and the token before it, in one number.  Of the
        arcs that end, only one belongs to a path, and the next arc starts after it.
        """
        under_way, ended = [], NONE
        for arc in self.sets[number]:
            before = (arc & AFTER) - 1
            node = self.children.get(arc >> 24 << 8 | byte)
            if node is None:
                continue
            token = self.ends[node]
            if token != NONE and ended == NONE and (before == NONE or self._follows(before, token)):
                ended = token
            if node in self.inner:
                under_way.append(node << 24 | before + 1)
        found = *under_way, ended + 1
        after = self.numbers.get(found)
        if after is None:
            after = self.numbers[found] = len(self.sets)
            self.sets.append(found)
            self.last.append(ended)
        self.table[number << 8 | byte] = after
        return after

    def encode(self, word: bytes) -> list[int]:
        """The tokens of a word: the labels on its one path."""
        if len(self.sets) > MOST_SETS:
            self._forget()
        known, last, passed, at = self.table.get, self.last, [], 0
        for byte in word:
            after = known(at << 8 | byte)
            at = self._advance(at, byte) if after is None else after
            passed.append(at)
        tokens, end = [], len(word)
        while end:
            token = last[passed[end - 1]]
            tokens.append(token)
            end -= self.sizes[token]
        tokens.reverse()
        return tokens


def read_tokenizer(path: str) -> tuple[list[bytes | None], list[tuple[int, int, int]], dict[str, int]]:
    """Labels, merges and special tokens of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    letters, vocabulary = byte_letters(), told["model"]["vocab"]
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    labels: list[bytes | None] = [None] * (max([*vocabulary.values(), *special.values()]) + 1)
    for piece, token in vocabulary.items():
        if piece not in special:
            labels[token] = bytes(map(letters.__getitem__, piece))
    pairs = (m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"])
    return labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], special


class Encoder:
    """Texts to tokens.  Special tokens in a text are kept whole."""

    def __init__(self, labels: list[bytes | None], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.special = special
        self.automaton = Automaton(labels, merges)
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        #: A space inside a longer stretch of white space.
        self.wide = re.compile(r"\s \s")
        self.known = Remembered(self._part)

    def _word(self, word: str) -> bytes:
        return array("i", self.automaton.encode(word.encode())).tobytes()

    def _part(self, part: str) -> bytes:
        """The tokens of a space and what follows it, mostly a word with or without a mark."""
        if part.isalpha():
            return self._word(" " + part)
        word = part.rstrip(MARKS)
        if word.isalpha():
            return self.known[word] + self._word(part[len(word):])
        return self._words(" " + part)

    def _words(self, text: str) -> bytes:
        return b"".join(map(self._word, self.words.findall(text)))

    def _plain(self, text: str) -> bytes:
        """The tokens of a text without special tokens.

        A space after a visible character or before one starts a word or stands alone, so
        the parts between such spaces are encoded, and remembered, by themselves.
        """
        if self.wide.search(text):
            return self._words(text)
        first, *parts = text.split(" ")
        return self._words(first) + b"".join(map(self.known.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        """The tokens of a text, as 32-bit numbers."""
        parts = self.marks.split(text) if any(mark in text for mark in self.special) else [text]
        return b"".join(array("i", [self.special[part]]).tobytes() if place % 2 else self._plain(part)
                        for place, part in enumerate(parts))


def byte_pair_codec(spark: SparkSession, path: str):
    """Column functions ``encode(text)`` to an array of token ids, ``decode(ids)`` to text, and
    ``round_trip(text)`` to a struct of both, ``ids`` and ``decoded``.

    All treat null as empty.  Only the session's driver reads the file at ``path``.  A worker
    builds the automaton from what it is sent once, and keeps the words it has seen for its
    next tasks.  A round trip needs half the workers, and so half the memory, of its two parts.
    """
    labels, merges, special = read_tokenizer(path)
    shared = spark.sparkContext.broadcast({"tokenizer": (labels, merges, special)})
    spoken = list(labels)
    for text, token in special.items():
        spoken[token] = text.encode()
    shared_labels = spark.sparkContext.broadcast(spoken)

    def ids_of(texts: pa.Array) -> pa.Array:
        kept = shared.value
        if "encoder" not in kept:
            gc.collect()  # an encoder of earlier tasks refers to itself and would stay
            kept["encoder"] = Encoder(*kept.pop("tokenizer"))
        tokens, ends = bytearray(), array("i", [0])
        for text in texts:
            tokens += kept["encoder"].encode(text.as_py() or "")
            ends.append(len(tokens) // 4)
        return pa.ListArray.from_arrays(np.frombuffer(ends, np.int32), np.frombuffer(tokens, np.int32))

    def text_of(lists: pa.Array) -> pa.Array:
        label = shared_labels.value.__getitem__
        return pa.array((b"".join(map(label, tokens.values.to_numpy().tolist() if tokens.is_valid else []))
                         .decode("utf-8", "replace") for tokens in lists), pa.string())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(ids_of, batches)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(text_of, batches)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(ids_of, batches):
            yield pa.StructArray.from_arrays([ids, text_of(ids)], ["ids", "decoded"])

    return (F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string"),
            F.arrow_udf(round_trip, "struct<ids: array<int>, decoded: string>"))


def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids joined by commas and of the decoded text.  Null and empty
    texts have no tokens; rows that repeat have the same result.
    """
    *_, round_trip = byte_pair_codec(docs.sparkSession, path)

    def sha256(text: Column) -> Column:
        return F.sha2(text, 256)

    return docs.select("doc_id", round_trip("text").alias("told")).select(
        "doc_id", F.size("told.ids").cast("long").alias("n_tokens"), sha256(F.array_join("told.ids", ",")).alias("ids_sha256"),
        sha256(F.col("told.decoded")).alias("decoded_sha256"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document."""
    return digest_tokens(documents(spark, folder), byte_bpe())
