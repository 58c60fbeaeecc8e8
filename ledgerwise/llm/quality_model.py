"""Learned document quality: logistic regression on hashed word n-grams.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed number of weights. A
word that repeats the one before counts as a repetition, whatever the word. The weights are
learned one document at a time by follow-the-regularised-leader updates, which keep weights
without evidence at zero. A score is the sparse dot product of a text's features and the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import BROADCAST_IDS, Memo, limit_batches, small_enough

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 18
BIAS = 1 << BITS
REPEATED = np.uint32(zlib.crc32(b"the same word again"))
PAIR = np.uint32(0x9E3779B1)


def _hashes(chunk: str) -> bytes:
    return np.array([zlib.crc32(t.encode("utf-8", "replace")) for t in TOKEN.findall(chunk)], np.uint32).tobytes()


def features(text: str | None, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; the values have length 1 and the bias comes last."""
    tokens = np.frombuffer(b"".join(map(memo.__getitem__, text.split())) if text else b"", np.uint32).copy()
    again = np.flatnonzero(tokens[1:] == tokens[:-1]) + 1
    tokens[again] = REPEATED
    pairs = (tokens[:-1] * PAIR) ^ (tokens[1:] >> np.uint32(3))
    places, counts = np.unique(np.concatenate((tokens, pairs)) >> np.uint32(32 - BITS), return_counts=True)
    values = np.sqrt(counts)
    norm = np.sqrt(counts.sum()) or 1.0
    return np.append(places, BIAS).astype(np.int64), np.append(values / norm, 1.0)


def learn(examples: Iterator[tuple[np.ndarray, np.ndarray, int]], rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after an update for each of (places, values, label)."""
    slack, squares = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for places, values, label in examples:
        z, n = slack[places], squares[places]
        w = weights(z, n)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        slack[places] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / rate * w
        squares[places] += slope**2
    return weights(slack, squares)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, steps: int = 30_000, rate: float = 0.5, l1: float = 0.01, l2: float = 0.1
) -> np.ndarray:
    """Weights learned from `docs` (doc_id, text) with `labels` (doc_id, label), label 0 or 1.

    One task learns from at most about `max_documents` documents, drawn from the labels by a hash of
    doc_id before any text is read, and goes over them until it has made about `steps` updates.
    Rows with a null doc_id, label or text teach nothing; of rows with the same doc_id one does.
    Without examples every score is 0.5.
    """
    limit_batches(docs.sparkSession)
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    every = max(1, -(-known.count() // max_documents))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = docs.select("doc_id", "text").filter("text IS NOT NULL").join(small_enough(drawn, BROADCAST_IDS), "doc_id")

    @F.pandas_udf("places array<int>, values array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = Memo(_hashes)
        for texts in batches:
            yield pd.DataFrame([features(t, memo) for t in texts], columns=["places", "values"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for b in batches for r in zip(b["places"], b["values"], b["label"], strict=True)]
        rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
        passes = -(-steps // max(1, len(rows)))
        found = learn((r for _ in range(passes) for r in rows), rate, l1, l2)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"place": used, "weight": found[used]})

    encoded = sample.select("doc_id", "label", encode("text").alias("features"))
    encoded = encoded.select("doc_id", F.struct(F.xxhash64("features").alias("at"), "features.places", "features.values", "label").alias("row"))
    ordered = encoded.groupBy("doc_id").agg(F.min("row").alias("row")).select("row.*").repartition(1).sortWithinPartitions("at", "label").drop("at")
    learned = ordered.mapInPandas(fit, "place int, weight double").toPandas()
    weights = np.zeros(BIAS + 1)
    weights[learned["place"].to_numpy(np.int64)] = learned["weight"]
    return weights


def quality_column(spark: SparkSession, weights: np.ndarray, text: str | Column = "text") -> Column:
    """The probability of label 1 for each text; a null or empty one is scored by the bias alone."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, memo = shared.value, Memo(_hashes)
        for texts in batches:
            sums = [weights[places] @ values for places, values in (features(t, memo) for t in texts)]
            yield pd.Series(1 / (1 + np.exp(-np.array(sums, np.float64))))

    return score(text)
