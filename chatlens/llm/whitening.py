"""Whitening of embeddings: their leading components, uncorrelated and of equal variance.

Vectors are put on a grid of whole numbers, so that equal ones are counted once and
sums are exact.  The covariance is summed in tasks; only its matrix, whose size
depends on the length of a vector alone, is taken apart on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.spectrum import leading_eigenpairs
from chatlens.session import stored

GRID = 256  # steps of the grid from 0 to 1
_GATHER = 32  # tasks that add up the sums of all others


class Whitening(NamedTuple):
    """Components of ``count`` different vectors with sums ``total``, all on the grid.

    ``variances`` fall; ``directions`` are unit vectors as rows.  ``error`` is the
    largest difference between the covariance of the whitened vectors and the
    identity matrix, measured over all of them.
    """

    count: int
    total: list[int]
    variances: np.ndarray
    directions: np.ndarray
    trace: float
    error: float


def on_grid(vector: str) -> Column:
    """The vector as whole numbers, rounded down; null if it is null or has an entry that is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(GRID * c.cast("double"))))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` returns for blocks of ``vectors``, added up in tasks before the driver."""
    zero = measure(np.zeros((0, width), np.int64))
    saved = lambda total: pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])
    read = lambda part: np.frombuffer(part, zero.dtype).reshape(zero.shape)

    def measure_rows(batches):
        yield saved(sum((measure(_rows(batch.column("x"), width)) for batch in batches), zero))

    def add(batches):
        yield saved(sum((read(part) for batch in batches for part in batch.column("part").to_pylist()), zero))

    parts = vectors.mapInArrow(measure_rows, "part binary").repartition(_GATHER).mapInArrow(add, "part binary")
    return sum((read(row.part) for row in parts.collect()), zero)


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening:
    """Find the leading ``components`` of the column ``vector``; those without variance are left out.

    Equal vectors count once.  Unusable ones (see :func:`on_grid`) do not count,
    nor do those of another length than most have; of equally frequent lengths the
    greatest is taken.
    """
    grid = stored(embeddings.select(on_grid(vector).alias("x")).where("x is not null").distinct(), "vectors")
    length = grid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None or length.width == 0:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    width, count = length.width, length["count"]
    grid = grid.where(F.size("x") == width)
    # Two sums of half the digits each do not overflow.
    halves = _total(grid, width, lambda x: np.array([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]))
    total = [(int(high) << 32) + int(low) for high, low in halves.T]
    # Sums of whole numbers are exact, in any order; what the rounded centre leaves is subtracted.
    centre = np.array([round(t / count) for t in total], float)
    rest = np.array([t / count for t in total]) - centre

    def products(x: np.ndarray) -> np.ndarray:
        from_centre = x - centre
        return from_centre.T @ from_centre

    covariance = _total(grid, width, products) / count - np.outer(rest, rest)
    variances, directions = leading_eigenpairs(covariance, components)
    model = Whitening(count, total, variances, directions, float(np.trace(covariance)), 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = _whiten(x, model)
        return white.T @ white

    error = np.abs(_total(grid, width, whitened_products) / count - np.eye(len(variances))).max(initial=0)
    return model._replace(error=float(error))


def _whiten(x: np.ndarray, model: Whitening) -> np.ndarray:
    mean = np.array([t / model.count for t in model.total])
    return (x - mean) @ (model.directions / np.sqrt(model.variances)[:, None]).T


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding", whitened: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """Add the whitened components of every row, and how far its vector lies from the mean.

    ``deviation`` is the exact sum of (count * x - total)^2 over all entries x of
    the vector on the grid, or null if that is 2^63 or more.  Both are null for an
    unusable vector or one of another length than the model's.  Other columns stay;
    columns with the names of the two new ones are replaced.
    """
    embeddings = embeddings.drop(whitened, deviation)
    width = len(model.total)
    wrapped = np.array([(t + (1 << 63)) % (1 << 64) - (1 << 63) for t in model.total], np.int64)

    def run(batches):
        for batch in batches:
            x = batch.column(batch.num_columns - 1)
            usable = np.flatnonzero(x.is_valid().to_numpy(zero_copy_only=False))
            rows = _rows(x.take(pa.array(usable)), width)
            # Differences are exact modulo 2^64, so their squares' sum is too.
            exact = ((rows * np.int64(model.count) - wrapped) ** 2).sum(axis=1)
            rough = ((rows * float(model.count) - np.array(model.total, float)) ** 2).sum(axis=1)
            white, far = [None] * len(x), [None] * len(x)
            for i, values, far_i, fits in zip(usable.tolist(), _whiten(rows, model).tolist(), exact.tolist(), rough < 2.0**63):
                white[i], far[i] = values, far_i if fits else None
            columns = [*batch.columns[:-1], pa.array(white, pa.list_(pa.float64())), pa.array(far, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], whitened, deviation])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in embeddings.schema)
    fits = F.when(F.size(vector) == width, on_grid(vector)) if width else F.lit(None).cast("array<bigint>")
    unused = "_" + max(embeddings.columns, key=len)
    return embeddings.withColumn(unused, fits).mapInArrow(run, f"{fields}, `{whitened}` array<double>, `{deviation}` bigint")
