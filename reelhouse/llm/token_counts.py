"""Token counts by greedy longest match, without building the pieces.

The vocabulary is a trie over bytes.  Where no longer match exists, a node's failure link
leads to the node to go on from, and the number of pieces that are complete by then is
precomputed with it.  Each byte of a word is therefore read once.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents

#: What is matched by itself: a word with one space before it, and white space that is left.
UNITS = r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"

#: Units whose counts a task remembers before it starts over.
REMEMBERED = 500_000


#: Children by ``node << 8 | byte``, failure links, and pieces completed with each link.
Automaton = tuple[dict[int, int], list[int], list[int]]


def _step(automaton: Automaton, node: int, byte: int) -> tuple[int, int]:
    """The node after ``byte`` and the pieces completed on the way."""
    children, fail, popped = automaton
    count = 0
    while (after := children.get(node << 8 | byte)) is None:
        count += popped[node]
        node = fail[node]
    return after, count


def build(vocabulary: Iterable[bytes]) -> Automaton:
    """The automaton of a vocabulary of bytes.  Each single byte counts as a piece too."""
    children, whole, below = {}, set(), [[]]
    for piece in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
        node = 0
        for byte in piece:
            child = children.get(node << 8 | byte)
            if child is None:
                child = children[node << 8 | byte] = len(below)
                below[node].append((byte, child))
                below.append([])
            node = child
        whole.add(node)
    automaton = children, [0] * len(below), [0] * len(below)
    _, fail, popped = automaton
    queue = deque([0])
    while queue:
        node = queue.popleft()
        for byte, child in below[node]:
            queue.append(child)
            if child in whole:
                popped[child] = 1
            else:
                fail[child], count = _step(automaton, fail[node], byte)
                popped[child] = popped[node] + count
    return automaton


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Pieces of ``word`` when the longest one is taken again and again."""
    node = total = 0
    for byte in word:
        node, count = _step(automaton, node, byte)
        total += count
    while node:
        total += automaton[2][node]
        node = automaton[1][node]
    return total


def byte_letters() -> dict[str, int]:
    """The bytes that byte-level tokenizers mean by the letters of their files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    return [bytes(map(letters.__getitem__, p)) for p in pieces if all(c in letters for c in p)]


def token_counter(spark: SparkSession, vocabulary: Iterable[bytes]):
    """A column function: the number of pieces in a text; null counts as empty.

    Words end at ASCII white space.  Each is matched with the space before it, as the
    vocabulary writes words.  Line breaks, indentation and other white space are matched too.
    """

    shared = spark.sparkContext.broadcast(build(vocabulary))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, known, units = shared.value, {}, re.compile(UNITS)
        for texts in batches:
            totals = []
            for text in texts:
                parts = units.findall(text or "")
                if len(known) > REMEMBERED:
                    known = {}
                for part in parts:
                    if part not in known:
                        known[part] = count_pieces(automaton, part.encode("utf-8", "replace"))
                totals.append(sum(map(known.__getitem__, parts)))
            yield pd.Series(totals, dtype="int64")

    return F.pandas_udf(count, "long")


def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy token count of every document: ``doc_id, tokens``; repeated rows count alike."""
    count = token_counter(spark, byte_vocabulary(byte_bpe()))
    return documents(spark, folder).select("doc_id", count("text").alias("tokens"))
