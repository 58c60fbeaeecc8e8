"""Whitening of vectors along their leading principal components.

The components are eigenvectors of the covariance matrix, which is never formed: each pass over
the vectors gives its products with a few directions. Jacobi-Davidson finds the eigenvectors from
such products. It keeps a small subspace, takes the best approximations in it (Rayleigh-Ritz), and
extends it by the solutions of projected correction equations, found by an inner MINRES. All open
components share each pass. Those whose residual reaches double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed
from ledgerwise.llm.expressions import whole_vector

Product = Callable[[np.ndarray], np.ndarray]
BLOCK_ROWS = 4096
VECTORS_PER_TASK = 200_000
LARGEST_COMPONENT = 1 << 30
GUARDS = 8  # further eigenpairs that are followed, so that close ones separate sooner
LARGEST_BASIS = 48
MOST_ROUNDS = 60


def projected_minres(apply: Product, right: np.ndarray, steps: int = 4, precision: float = 1e-3) -> np.ndarray:
    """Approximate solutions x of apply(x) = right, each column a system of its own.

    `apply` is symmetric in each column. Columns that are solved stay as they are.
    """

    def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)

    x, before, turn, turn_before = (np.zeros_like(right) for _ in range(4))
    length = np.linalg.norm(right, axis=0)
    now, goal, rest = divided(right, length), length * precision, length.copy()
    cosine, cosine_before = np.ones_like(length), np.ones_like(length)
    sine, sine_before = np.zeros_like(length), np.zeros_like(length)
    for _ in range(steps):
        after = apply(now)
        along = (now * after).sum(axis=0)
        after -= along * now + length * before
        length_after = np.linalg.norm(after, axis=0)
        corner = cosine * along - cosine_before * sine * length
        size = np.hypot(corner, length_after)
        above = sine * along + cosine_before * cosine * length
        turn, turn_before = divided(now - sine_before * length * turn_before - above * turn, size), turn
        cosine, cosine_before = divided(corner, size), cosine
        sine, sine_before = divided(length_after, size), sine
        x += cosine * rest * turn
        rest = -sine * rest
        before, now, length = now, divided(after, length_after), length_after
        if (np.abs(rest) <= goal).all():
            break
    return x


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that `vectors` add to an orthonormal basis, orthonormal too."""
    new = basis[:, :0]
    for column in vectors.T:
        for _ in range(3):
            length = np.linalg.norm(column)
            if length < 1e-150:
                break
            column = column / length
            kept = column - basis @ (basis.T @ column) - new @ (new.T @ column)
            lost, column = np.linalg.norm(kept) < 0.5, kept
            if not lost:
                new = np.column_stack((new, column / np.linalg.norm(column)))
                break
    return new


def leading_eigenpairs(product: Product, dimensions: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    `product` multiplies a positive semidefinite matrix, known only by it, with several columns.
    """
    count, tracked = min(count, dimensions), min(count + GUARDS, dimensions)
    random = np.random.default_rng(seed)
    basis = _orthonormal(random.standard_normal((dimensions, tracked)), np.zeros((dimensions, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1][:tracked], turns[:, ::-1][:, :tracked]
        found, found_images = basis @ turns, images @ turns
        residuals = found_images - found * values
        locked = np.linalg.norm(residuals, axis=0) <= 16 * dimensions * np.finfo(float).eps * max(values[0], 0.0)
        if locked[:count].all() or basis.shape[1] == dimensions:
            return values[:count], found[:, :count]
        if basis.shape[1] + tracked > LARGEST_BASIS:
            basis, images = found, found_images
        fixed, open_pairs, shifts = found[:, locked], found[:, ~locked], values[~locked]

        def outside(columns: np.ndarray) -> np.ndarray:
            columns = columns - fixed @ (fixed.T @ columns)
            return columns - open_pairs * (open_pairs * columns).sum(axis=0)

        def corrected(columns: np.ndarray) -> np.ndarray:
            columns = outside(columns)
            return outside(product(columns) - columns * shifts)

        steps = projected_minres(corrected, -outside(residuals[:, ~locked]))
        new = _orthonormal(steps, basis)
        if not new.shape[1]:
            new = _orthonormal(random.standard_normal((dimensions, 1)), basis)
        basis, images = np.column_stack((basis, new)), np.column_stack((images, product(new)))
    raise ArithmeticError(f"no convergence in {MOST_ROUNDS} rounds")


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` finds: `count` distinct vectors, their `sums` by dimension, and the components.

    `variances` fall, `components` are unit columns, and `explained` is each one's share of the
    total variance. `identity_error` is the largest deviation of the whitened vectors' covariance
    from the identity.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def _total(batches: Iterator[pd.DataFrame], part: Callable[[bytes], np.ndarray]) -> Iterator[pd.DataFrame]:
    total = None
    for value in (part(data) for batch in batches for data in batch["data"]):
        total = value if total is None else total + value
    if total is not None:
        yield pd.DataFrame({"data": [total.tobytes()]})


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of `part`, a matrix for each block of vectors, over all blocks; one task adds up the others' sums."""

    def of_block(block: bytes) -> np.ndarray:
        return part(np.frombuffer(block, "<i4").reshape(-1, dimensions).astype(np.float64))

    parts = blocks.mapInPandas(lambda batches: _total(batches, of_block), "data binary").repartition(1)
    total = parts.mapInPandas(lambda batches: _total(batches, np.frombuffer), "data binary").first()
    return np.frombuffer(total.data)


def fit_whitening(whole: DataFrame, dimensions: int, components: int = 4) -> Whitening | None:
    """Fit on the distinct vectors in the column `vector`, whole numbers; None if there is none.

    Each pass returns one number for each dimension and direction to the driver. Directions in
    which the vectors don't vary, beyond rounding, are no components.
    """

    def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = np.stack(batch["vector"][at : at + BLOCK_ROWS].to_numpy()).astype("<i4")
                yield pd.DataFrame({"data": [rows.tobytes()]})

    distinct = checkpointed(whole.select("vector").distinct())
    sums = sorted(
        distinct.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"), F.count("*").alias("n")).collect()
    )
    if not sums:
        return None
    count, totals = sums[0].n, tuple(row.total for row in sums)
    mean = np.array(totals) / count
    blocks = checkpointed(distinct.coalesce(-(-count // VECTORS_PER_TASK)).mapInPandas(blocks_of, "data binary"))

    def product(directions: np.ndarray) -> np.ndarray:
        products = _summed(blocks, lambda rows: (rows - mean).T @ ((rows - mean) @ directions), dimensions)
        return products.reshape(directions.shape) / count

    trace = _summed(blocks, lambda rows: ((rows - mean) ** 2).sum(axis=0), dimensions).sum() / count
    variances, vectors = leading_eigenpairs(product, dimensions, components)
    used = variances > dimensions * np.finfo(float).eps * trace
    variances, vectors = variances[used], vectors[:, used]
    scaled = vectors / np.sqrt(variances)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled
        return np.vstack((white.sum(axis=0), white.T @ white))

    error = 0.0
    if used.any():
        first, *second = _summed(blocks, moments, dimensions).reshape(-1, len(variances)) / count
        error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(len(variances))).max())
    return Whitening(count, totals, variances, vectors, variances / trace if trace else variances, error)


def whitened_vectors(
    table: DataFrame, vector: str | Column = "embedding", dimensions: int = 64, scale: int = 256, components: int = 4
) -> tuple[DataFrame, Whitening | None]:
    """(vec_id, deviation, whitened) for each vector, and the fit behind them.

    Components are multiplied by `scale` and rounded down to whole numbers x. `whitened` holds
    the centred vector's coordinate on each principal component over that one's standard
    deviation. `deviation` is the exact sum of (n * x - S)^2 over the dimensions, with n distinct vectors and their
    sums S. Repeated vectors count once in the fit, and each row gets a result. Vectors with another number
    of components, or with null or non-finite ones, are left out, as are other columns. If all vectors
    are equal, `whitened` is empty.
    """
    kept = table.select("vec_id", whole_vector(vector, dimensions, scale, LARGEST_COMPONENT).alias("vector"))
    kept = checkpointed(kept.filter("vector IS NOT NULL"))
    fit = fit_whitening(kept, dimensions, components)
    if fit is None:
        return kept.selectExpr("vec_id", "CAST(NULL AS DECIMAL(38, 0)) AS deviation", "CAST(NULL AS array<double>) AS whitened"), None
    mean, scaled = np.array(fit.sums) / fit.count, fit.components / np.sqrt(fit.variances)

    @F.pandas_udf("array<double>")
    def whiten(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ scaled) if len(vectors) else [])

    sums = F.array(*(F.lit(s).cast("decimal(38,0)") for s in fit.sums))
    off = F.zip_with("vector", sums, lambda x, s: (x.cast("decimal(10,0)") * F.lit(fit.count).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return kept.select("vec_id", deviation.alias("deviation"), whiten("vector").alias("whitened")), fit
