"""Clusters, whitening and source mixes against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from ledgerwise.llm.centroid_clusters import centroid_clusters
from ledgerwise.llm.mixing import mix_sources, permuted, shard_draws, target_words
from ledgerwise.llm.queries import embedding_clusters, source_mix, whitened_embeddings
from ledgerwise.llm.whitening import leading_eigenpairs, whitened_vectors

VECTORS = "vec_id long, embedding array<double>, cluster string, vector string, distance int"
NAN, INFINITE = float("nan"), float("inf")


def vector_rows(count: int, dimensions: int) -> list[tuple]:
    """Vectors on a coarse grid, so that ties occur, with repeated and unusable ones among them."""
    grid = np.random.default_rng(5).integers(-3, 4, (count, dimensions)) / 2
    rows = [(i, v.tolist()) for i, v in enumerate(grid)]
    rows += [rows[3], (None, rows[4][1]), (900, rows[5][1])]
    odd = [None, [], [1.0], [None] * dimensions, [NAN] * dimensions, [INFINITE] + [0.0] * (dimensions - 1)]
    return [(*row, "x", "x", 1) for row in rows + [(1000 + i, v) for i, v in enumerate(odd)]]


def plain_clusters(rows: list[tuple], scale: int, clusters: int, rounds: int) -> list[tuple]:
    table = np.floor(scale * np.array([r[1] for r in rows])).astype(int)
    order = [i for i in range(len(rows)) if rows[i][0] is not None]
    order.sort(key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), table[i].tolist()))
    centroids = table[order[:clusters]]
    for left in range(rounds, -1, -1):
        distances = ((table[:, None] - centroids) ** 2).sum(axis=2)
        found = distances.argmin(axis=1)
        if left:
            centroids = np.array([table[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else c for k, c in enumerate(centroids)])
    return [(r[0], int(k), int(d)) for r, k, d in zip(rows, found, distances.min(axis=1), strict=True)]


@pytest.mark.parametrize(("count", "clusters"), [(400, 16), (5, 16), (60, 1)])
def test_clusters_equal_the_plain_version(spark, count, clusters):
    rows = vector_rows(count + 6, 6)
    table = spark.createDataFrame(rows, VECTORS)
    found, centroids = centroid_clusters(table, dimensions=6, scale=4, clusters=clusters)
    assert Counter(map(tuple, found.collect())) == Counter(plain_clusters(rows[:-6], 4, clusters, 3))
    assert centroids.shape == (min(clusters, count + 8), 6)


def test_unusable_vectors_give_no_cluster(spark):
    table = spark.createDataFrame(vector_rows(6, 6), VECTORS)
    found, centroids = centroid_clusters(table.filter("vec_id >= 1000"), dimensions=6)
    assert found.count() == 0 == len(centroids)
    assert found.columns == ["vec_id", "cluster", "distance"]
    huge = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises((SparkRuntimeException, PythonException)):
        centroid_clusters(huge, dimensions=2)[0].collect()


@pytest.mark.parametrize("values", [[9, 5, 4.999, 1, 1, 1], [3, 3, 3], [2, 0, 0, 0, 0], [0, 0], [7]])
def test_eigenpairs_come_from_products_alone(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenpairs(lambda columns: matrix @ columns, size, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(min(4, size)), atol=1e-13)


def test_eigenpairs_of_a_large_matrix_with_close_values():
    table = np.random.default_rng(3).standard_normal((4000, 200))
    matrix = table.T @ table / 4000
    found, vectors = leading_eigenpairs(lambda columns: matrix @ columns, 200, 4)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_whitening_equals_the_plain_version(spark):
    rows = vector_rows(300, 6)
    stretched = [(r[0], [x * (k + 1) for k, x in enumerate(r[1])] if r[1] and None not in r[1] else r[1], *r[2:]) for r in rows]
    found, fit = whitened_vectors(spark.createDataFrame(stretched, VECTORS), dimensions=6)
    table = np.floor(256 * np.array([r[1] for r in stretched[:-6]]))
    distinct = np.unique(table, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = np.abs((table - distinct.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    deviation = ((len(distinct) * table - distinct.sum(axis=0)) ** 2).sum(axis=1)
    by_row = sorted((r.vec_id or -1, int(r.deviation), *np.abs(r.whitened).round(9)) for r in found.collect())
    assert by_row == sorted((r[0] or -1, int(d), *w.round(9)) for r, d, w in zip(stretched, deviation, expected, strict=False))
    assert fit.count == len(distinct) and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[:-5:-1] / values.sum(), rtol=1e-12)


def test_whitening_of_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, fit = whitened_vectors(same, dimensions=2)
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, []), (0, [])] and fit.count == 1
    found, fit = whitened_vectors(same.limit(0), dimensions=2)
    assert found.count() == 0 and fit is None
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {len(r.whitened) for r in whitened_vectors(flat, dimensions=3)[0].collect()} == {1}


def test_permutations_hit_every_number_once():
    for size in (1, 2, 3, 5, 64, 1000):
        orders = [permuted(np.arange(size), size, np.full(size, key)) for key in (1, 2)]
        assert all(sorted(order.tolist()) == list(range(size)) for order in orders)
        assert size < 64 or (orders[0] != orders[1]).any()


def test_targets_and_draws():
    assert target_words([100, 100, 10], [1, 1, 2]) == [90, 90, 30]
    assert target_words([0, 50], [5, 1]) == [0, 50]
    assert target_words([], []) == []
    draws = shard_draws(np.array([700, 40, 0, 3]), 16, seed=1)
    assert draws.sum(axis=0).tolist() == [700, 40, 0, 3] and draws.min() >= 0 and np.ptp(draws.sum(axis=1)) <= 1


DOCUMENTS = "doc_id long, text string, source string, block int, size string, first int"


def document_rows() -> list[tuple]:
    texts = [None, "", " \t\n", "one", " ".join(f"w{i}" for i in range(5000))]
    texts += [" ".join(f"{i}.{k}" for k in range(i % 90)) for i in range(300)]
    sources = ["a", "b", "é", None, "a", "a"]
    rows = [(i, text, sources[i % len(sources)]) for i, text in enumerate(texts)]
    return [(*row, 1, "x", 1) for row in rows + [rows[50], (None, "no id here", "b")]]


def test_the_mix_holds_the_documents_own_words_near_the_targets(spark):
    rows = document_rows()
    mix, aims = mix_sources(spark.createDataFrame(rows, DOCUMENTS), lambda s: [1.0, 3.0, 2.0, 1.0], block_words=16, shards=5)
    pieces = mix.collect()
    words = {r[0]: (r[1] or "").split() for r in rows}
    assert all(words[p.doc_id][p.start : p.start + p.n_words] == p.text.split() for p in pieces)
    assert len({(p.shard, p.place) for p in pieces}) == len({(p.shard, p.place, p.source, p.block) for p in pieces})
    taken, uses = Counter(), Counter((p.source, p.block, p.doc_id, p.start) for p in pieces)
    for p in pieces:
        taken[p.source] += p.n_words
    assert max(uses.values()) <= 3 * 2  # one row is there twice
    for aim in aims.collect():
        assert aim.source_size == sum(len((r[1] or "").split()) for r in rows if r[2] == aim.source)
        assert abs(taken[aim.source] - aim.target) <= 32
    again, _ = mix_sources(spark.createDataFrame(rows[::-1], DOCUMENTS).repartition(3), lambda s: [1.0, 3.0, 2.0, 1.0], block_words=16, shards=5)
    assert Counter(again.collect()) == Counter(pieces)


def test_a_mix_of_nothing_is_empty(spark):
    docs = spark.createDataFrame(document_rows()[:3], DOCUMENTS)
    for table in (docs, docs.limit(0)):
        assert mix_sources(table, lambda s: [1.0] * len(s))[0].count() == 0


def test_ready_made_runs(spark, tmp_path):
    vectors = [(i, np.random.default_rng(i).standard_normal(64).tolist()) for i in range(40)] + [(40, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame(document_rows()[:-2], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    clusters = embedding_clusters(spark, str(tmp_path)).collect()
    assert len(clusters) == 40 and {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    assert all(r.cluster_inertia == sum(o.distance for o in clusters if o.cluster == r.cluster) for r in clusters)
    white = whitened_embeddings(spark, str(tmp_path)).collect()
    assert Counter(r.component for r in white) == dict.fromkeys(range(1, 5), 40) and {r.n for r in white} == {40}
    mixed = source_mix(spark, str(tmp_path)).collect()
    assert len(mixed) == len(document_rows()) - 2 and all(0 <= r.taken <= 3 * r.size for r in mixed)
