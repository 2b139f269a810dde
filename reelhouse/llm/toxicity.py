"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what recurs in toxic
text.  A window of a document, one word, is compressed with each; how many bytes the toxic
dictionary saves is the window's distance.  The number of windows beyond a calibrated
threshold gives the document's score.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents, held_out, labelled_sample

#: Labelled documents that the dictionaries and thresholds are fitted to.
SAMPLE = 12_000
#: Compression level: the lowest that weighs each way to write a window.
LEVEL = 16
#: Bytes of each dictionary.
DICTIONARY = 1 << 17
#: Toxic documents a piece must help explain to enter the dictionary, and pieces a document needs.
SUPPORT, EXPLAINED = 4, 3
#: Ends both dictionaries and starts each window: zstandard stores very short input as it is.
CARRIER = "abcdefgh" * 2
#: Windows whose distance a task remembers before it starts over.
REMEMBERED = 600_000
#: Windows over the threshold beyond which more make no difference.
MOST_HITS = 8

_WORD = re.compile(r"[^\W_]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _pieces(text: str) -> set[str]:
    """A text's words and their beginnings of four letters and more."""
    words = set(_words(text))
    return words | {w[:n] for w in words for n in range(4, min(len(w), 12))}


def _toxic_pieces(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Pieces that explain the toxic texts, the most frequent last.

    A piece counts for the toxic texts that fewer than ``EXPLAINED`` chosen pieces are in.
    Near copies of one toxic text therefore can't bring in all of its words.
    """
    found = [_pieces(t) for t in toxic]
    counts = Counter(p for pieces in found for p in pieces)
    other = Counter()
    for text in ordinary:
        other.update(p for p in _pieces(text) if counts[p] >= SUPPORT)
    rate = len(toxic) / max(len(ordinary), 1)
    holders: dict[str, list[int]] = {p: [] for p, n in counts.items() if n >= SUPPORT and n >= 9 * max(rate, 0.02) * other[p]}
    for i, pieces in enumerate(found):
        for p in pieces & holders.keys():
            holders[p].append(i)
    hits, chosen = [0] * len(toxic), []
    gain = {p: len(h) for p, h in holders.items()}
    for p in sorted(holders, key=lambda p: (-gain[p], -len(p), p)):
        if sum(hits[i] < EXPLAINED for i in holders[p]) >= SUPPORT and not any(c.startswith(p) for c in chosen):
            chosen.append(p)
            for i in holders[p]:
                hits[i] += 1
    return chosen[::-1]


def _written(text: str) -> bytes:
    """Two bytes a letter, so that even a short word costs more than a reference to it."""
    return text.encode("utf-16-le", "replace")


def _dictionary(pieces: list[str]) -> bytes:
    return _written(" " + " ".join(pieces) + " " + CARRIER)[-DICTIONARY:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


class Distances:
    """Distances of a text's windows: bytes that the toxic dictionary saves.

    Distances below ``least`` may come out higher, but stay below it: a window that the
    ordinary dictionary leaves less than that to save isn't compressed again.
    """

    def __init__(self, ordinary: bytes, toxic: bytes, least: int = -100):
        self.ordinary, self.toxic, self.known = _compressor(ordinary), _compressor(toxic), {}
        self.least, self.shortest = least, len(self.toxic.compress(_written(f"{CARRIER} ")))

    def of(self, text: str) -> list[int]:
        words = _words(text)
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in words:
            if word not in self.known:
                self.known[word] = self._window(word)
        return list(map(self.known.__getitem__, words))

    def _window(self, word: str) -> int:
        data = _written(f"{CARRIER} {word} ")
        usual = len(self.ordinary.compress(data))
        if usual - self.shortest < self.least:
            return usual - self.shortest
        return usual - len(self.toxic.compress(data))


def fit(rows: pd.DataFrame) -> dict:
    """Train the dictionaries and calibrate threshold and scores on ``text, label`` rows.

    A quarter of the rows is kept from the dictionaries for the calibration.  The threshold
    is the one that parts that quarter best; a document's score is the smoothed share of
    toxic documents with as many windows over it.
    """
    rows = rows.drop_duplicates("text")
    later = rows["text"].map(lambda t: zlib.crc32(t.encode("utf-8", "replace")) % 4 == 0).astype(bool)
    train, check = rows[~later], rows[later]
    toxic = _toxic_pieces(train["text"][train["label"] == 1].tolist(), train["text"][train["label"] != 1].tolist())
    usual = Counter()
    for text in train["text"][train["label"] != 1]:
        usual.update(set(_words(text)))
    ordinary = [w for w, _ in usual.most_common(DICTIONARY // 8)][::-1]
    model = {"ordinary": _dictionary(ordinary), "toxic": _dictionary(toxic)}
    distances = Distances(**model)
    found = [(distances.of(text), label) for text, label in zip(check["text"], check["label"])]
    best = (math.inf, 1, [0.0] * (MOST_HITS + 1))
    for threshold in range(1, 13):
        seen = Counter((min(sum(d >= threshold for d in windows), MOST_HITS), int(label == 1)) for windows, label in found)
        scores, least = [], 0.0
        for hits in range(MOST_HITS + 1):
            bad, good = seen[hits, 1], seen[hits, 0]
            prior = min(0.1 + 0.3 * hits, 0.9)
            least = max(least, (bad + prior) / (bad + good + 1))
            scores.append(least)
        loss = -sum(n * math.log(scores[h] if bad else 1 - scores[h]) for (h, bad), n in seen.items())
        best = min(best, (loss, threshold, scores))
    return model | {"threshold": best[1], "scores": best[2]}


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict:
    """Fit to at most ``sample`` labelled documents, in one task; only the model returns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows))]})

    rows = labelled_sample(docs, labels, "toxic", sample).select("text", "label")
    model = rows.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(model[0]) if model else fit(pd.DataFrame({"text": [], "label": []}))


def scored(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` as ``row`` (all columns), ``toxicity`` and ``windows`` over the threshold.

    A null text counts as empty and scores as a text without toxic windows.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distances = Distances(model["ordinary"], model["toxic"], model["threshold"])
        for texts in batches:
            hits = [sum(d >= model["threshold"] for d in distances.of(t or "")) for t in texts]
            yield pd.Series([model["scores"][min(h, MOST_HITS)] for h in hits], dtype="float64")

    return docs.select(F.struct("*").alias("row"), F.pandas_udf(score, "double")("text").alias("toxicity"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return scored(docs, train(docs, labels)).where(F.col("toxicity") < threshold).select("row.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted``."""
    docs = documents(spark, folder)
    found = scored(docs.select("doc_id", "text"), train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
