"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never gathered: every step sends one direction to all
tasks and sums the products Xv and X'u that they compute.  A left vector u is
as long as the table, so it is kept as the combination of X's columns that
makes it, and its entries are computed where the rows lie.  The singular
values and vectors of the small bidiagonal matrix give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import store
from headway.llm.metric_search import whole_vectors
from headway.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
_CONVERGED = 1e-15


@dataclass
class Whitening:
    """Components (columns) of the covariance of ``rows`` vectors, with their deviations and share of the trace."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.components / self.deviations


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch["vector"]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The array ``of(matrix)`` added up over all blocks of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype="int32"), "amount": total})

    sums = rows.select("vector").mapInArrow(partial, f"place int, amount {kind}").groupBy("place").agg(F.sum("amount"))
    return np.array([amount for _, amount in sorted(sums.collect())])


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):  # the second pass removes what rounding left of the first
        known = np.array(basis)
        vector = vector - known.T @ (known @ vector)
    return vector


def fit_whitening(rows: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """The ``count`` strongest components of the rows' covariance, fewer if the rows vary in fewer directions.

    ``rows`` has ``vector`` (array of long, all of one length) and should be a
    written table, because every step reads it.  There are at most as many
    steps as dimensions.  They end once the wanted components have converged
    and the variance not yet reached is less than that of the weakest one, so
    that equal eigenvalues cannot be missed.  Rows without any variance give
    None.
    """
    totals = _summed(rows, lambda x: np.array([len(x), *x.sum(axis=0)]), "long")
    if len(totals) == 0:
        return None
    n, sums = int(totals[0]), totals[1:]
    mean, dims = sums / n, len(sums)
    energy = float(_summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    random = np.random.default_rng(0)
    right, left, images = [], [], []  # v, the combinations w with u = Xw, and X'u
    bidiagonal, beta, reached = np.zeros((dims, dims)), 0.0, 0.0
    vector = random.standard_normal(dims)
    while energy > 0 and len(right) < dims:
        step = len(right)
        right.append(vector / np.linalg.norm(vector))
        # X v less its part along earlier left vectors, whose products with X v their images give.
        direction = right[step].copy()
        for w, image in zip(left, images):
            direction -= (image @ right[step]) * w
        earlier = np.array(left).reshape(step, dims)

        def products(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            along = centred @ direction
            return np.concatenate([[along @ along], along @ centred, (earlier @ centred.T) @ along])

        found = _summed(rows, products)
        square, image, rest = found[0], found[1 : dims + 1], found[dims + 1 :]
        for r, w, known in zip(rest, left, images):
            square, direction, image = square - r * r, direction - r * w, image - r * known
        alpha = float(np.sqrt(max(square, 0.0)))
        flat = alpha <= 1e-13 * np.sqrt(energy)
        left.append(np.zeros(dims) if flat else direction / alpha)
        images.append(np.zeros(dims) if flat else image / alpha)
        bidiagonal[step, step] = 0.0 if flat else alpha
        reached += beta**2 + alpha**2
        vector = _orthogonal(images[step] - bidiagonal[step, step] * right[step], right)
        beta = float(np.linalg.norm(vector))

        inner, deviations, outer = np.linalg.svd(bidiagonal[: step + 1, : step + 1])
        top = min(count, step + 1)
        unsettled = beta * np.abs(inner[step, :top]).max()
        if step + 1 >= count and unsettled <= _CONVERGED * deviations[0] and energy - reached < deviations[top - 1] ** 2:
            break
        if beta <= 1e-13 * np.sqrt(energy):  # nothing new in this direction: go on from another one
            beta, vector = 0.0, _orthogonal(random.standard_normal(dims), right)
        elif step + 1 < dims:
            bidiagonal[step, step + 1] = beta
    if not right:
        return None
    strong = np.flatnonzero(deviations[:count] > 1e-12 * np.sqrt(energy))
    components = np.array(right).T @ outer[strong].T
    return Whitening(n, sums, components, deviations[strong] / np.sqrt(n), deviations[strong] ** 2 / energy)


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the strongest components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long).  The components
    are those of the distinct vectors, so copies carry no extra weight.  Null
    and empty vectors take no part, nor do vectors of another length than the
    most common one (of equally common ones, the longest).  Returns a row for
    each vector and component: ``vec_id``, ``component`` from 1, ``n``
    (distinct vectors), ``deviation`` (sum of squares of n x vector - sums,
    an error if it exceeds a long), ``whitened``, ``explained`` and
    ``identity_error``.  Repeated rows stay.  There are no rows if all
    vectors are equal.
    """
    kept = vectors.select("vec_id", "vector").where("size(vector) > 0")
    fit = store(kept.select("vector").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    same_length = F.size("vector") == (usual["dims"] if usual else 0)
    fit, kept = fit.where(same_length), kept.where(same_length)
    key = vectors.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    model = fit_whitening(fit, count)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    found = len(model.deviations)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    summed = _summed(fit, moments) / model.rows
    mean, squares = summed[:found], summed[found:].reshape(found, found)
    error = float(np.abs(squares - np.outer(mean, mean) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            apart = model.rows * x - model.sums
            if len(x) and float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2.0**63:
                raise OverflowError("the squared deviation of a vector exceeds 64 bits")
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype="int32"), len(x))),
                pa.array(np.full(len(x) * found, model.rows)),
                pa.array(np.repeat((apart**2).sum(axis=1), found)),
                pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * found, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in steps of 1/256, along their four strongest components."""
    return whiten(whole_vectors(read_table(spark, folder, "embeddings"), SCALE))
