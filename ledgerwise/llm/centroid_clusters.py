"""Clusters of whole-number vectors around centroids, with far centroids ruled out by pivots.

Each vector's distances to a few fixed pivots are stored once. By the triangle inequality, the
difference between a vector's and a centroid's distance to the same pivot can't exceed the
distance between the two, so in each round most centroids are ruled out without looking at the
vector itself. The others are measured exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed
from ledgerwise.llm.expressions import whole_vector

PIVOTS = 8
LARGEST_COMPONENT = 1 << 27
SLACK = 1e-5  # covers the rounding of stored pivot distances


def matrix(vectors: pd.Series, dtype: type = np.int64) -> np.ndarray:
    """A column of vectors as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(dtype)


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((vectors - centroid) ** 2).sum(axis=-1)


def choose_pivots(centroids: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The first centroid and those farthest, in sum, from the pivots already chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(centroids)):
        total = sum(np.sqrt(squared_distances(centroids, centroids[p])) for p in chosen)
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return centroids[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    bounds = np.stack([np.abs(to_pivots - c).max(axis=1) for c in pivot_distances(centroids, pivots)], axis=1)
    bounds = bounds * (1 - SLACK) - SLACK
    found = bounds.argmin(axis=1)
    best = squared_distances(vectors, centroids[found])
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, number] <= np.sqrt(best)) & (found != number))
        distance = squared_distances(vectors[near], centroid)
        closer = (distance < best[near]) | ((distance == best[near]) & (number < found[near]))
        found[near[closer]], best[near[closer]] = number, distance[closer]
    return found, best


def _first_centroids(table: DataFrame, count: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = table.filter("vec_id IS NOT NULL").orderBy(order, "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _means(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after every vector is assigned and every cluster's mean is rounded down."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, size = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                found, _ = nearest(vectors, matrix(batch["to_pivots"], np.float64), centroids, pivots)
                np.add.at(total, found, vectors)
                size += np.bincount(found, minlength=len(centroids))
        yield pd.DataFrame({"cluster": range(len(centroids)), "sums": list(np.column_stack((size, total)))})

    parts = table.select("vector", "to_pivots").mapInPandas(sums, "cluster int, sums array<long>")
    parts = parts.select("cluster", F.posexplode("sums").alias("place", "part"))
    table = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect():
        table[row.cluster, row.place] = row.total
    size, total = table[:, :1], table[:, 1:]
    return np.where(size > 0, total // np.maximum(size, 1), centroids)


def centroid_clusters(
    vectors: DataFrame, vector: str | Column = "embedding", dimensions: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for each vector, and the final centroids as rows of a matrix.

    Components are multiplied by `scale` and rounded down; `distance` is squared. Vectors with
    another number of components, or with null or non-finite ones, are left out, as are other columns.
    The first centroids are the vectors whose ids have the smallest hashes, so fewer vectors give
    fewer clusters, and repeated rows may start equal centroids, of which the later ones stay empty.
    Rows without a vec_id start no centroid. A whole-number component beyond 2^27 is an error,
    as squared distances would leave 64 bits. Only the centroids and their sums reach the driver.
    """
    kept = vectors.select("vec_id", whole_vector(vector, dimensions, scale, LARGEST_COMPONENT).alias("vector"))
    kept = kept.filter("vector IS NOT NULL")
    centroids = _first_centroids(kept, clusters)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    pivots = choose_pivots(centroids)

    @F.pandas_udf("array<float>")
    def to_pivots(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_distances(matrix(vectors), pivots).astype(np.float32)) if len(vectors) else [])

    table = checkpointed(kept.withColumn("to_pivots", to_pivots("vector")))
    for _ in range(rounds):
        centroids = _means(table, centroids, pivots)

    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"cluster": [], "distance": []})
        found, best = nearest(matrix(vectors), matrix(to_pivots, np.float64), centroids, pivots)
        return pd.DataFrame({"cluster": found, "distance": best})

    return table.select("vec_id", assign("vector", "to_pivots").alias("found")).select("vec_id", "found.*"), centroids
