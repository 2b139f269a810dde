"""Quality classifier: logistic regression on hashed word n-grams, trained with
follow-the-regularised-leader updates and scored as a sparse dot product."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents, held_out, labelled_sample

#: Labelled documents that the weights are fitted to, and passes over them.
SAMPLE, PASSES = 12_000, 4
BUCKETS = 1 << 18
#: Learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.5, 0.1

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_AGAIN = np.uint32(zlib.crc32(b"\0again"))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's token 1-grams and 2-grams, with values of length one in total.

    Words and runs of punctuation are tokens; a token that repeats the one before is read
    as a repeat mark.  Bucket 0 is the intercept.
    """
    tokens = _TOKEN.findall(text or "")
    one = np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) for t in tokens), np.uint32, len(tokens))
    one[1:][one[1:] == one[:-1]] = _AGAIN
    two = (one[:-1] * np.uint32(0x9E3779B1)) ^ (one[1:] * np.uint32(0x85EBCA77) + np.uint32(1))
    found = np.concatenate([one, two])
    found ^= found >> np.uint32(15)
    at, counts = np.unique(found % np.uint32(BUCKETS - 1) + np.uint32(1), return_counts=True)
    values = counts / max(np.sqrt(np.square(counts, dtype=np.float64).sum()), 1)
    return np.append(at, 0).astype(np.int64), np.append(values, 1.0)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit(rows: pd.DataFrame) -> np.ndarray:
    """Weights from ``text, label`` rows, taken one by one."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    examples = [(*features(text), int(label == 1)) for text, label in zip(rows["text"], rows["label"])]
    for _ in range(PASSES):
        for at, values, label in examples:
            w = weights(at)
            gradient = (_sigmoid(w @ values) - label) * values
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit to at most ``sample`` labelled documents, in one task; only weights return."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        w = fit(rows.sort_values("text").sample(frac=1, random_state=3))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"at": at, "w": w[at]})

    rows = labelled_sample(docs, labels, "quality", sample).select("text", "label")
    found = rows.repartition(1).mapInPandas(run, "at int, w double").toPandas()
    weights = np.zeros(BUCKETS)
    weights[found["at"]] = found["w"]
    return weights


def quality_score(docs: DataFrame, weights: np.ndarray):
    """A column function: the probability that a text is good.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([_sigmoid(shared.value[at] @ values) for at, values in map(features, texts)], dtype="float64")

    return F.pandas_udf(score, "double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    docs = documents(spark, folder)
    score = quality_score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
