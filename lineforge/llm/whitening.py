"""Whitening of embeddings: components that are uncorrelated and of unit variance.

Spark sums the covariance of the distinct vectors; its size depends on the number of
dimensions alone, so it is divided into components on the driver and goes back to
all tasks as one small matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.spectral import eigen
from lineforge.llm.storage import stored

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# A component with a smaller share of the variance has no direction of its own.
LEAST_SHARE = 1e-12
ROWS_AT_ONCE = 4096


def steps(vector: str) -> Column:
    """A vector in whole steps, or null if it is missing or holds a missing or
    non-finite entry."""
    def usable(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c)

    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)
    return F.when(F.forall(vector, usable), whole)


def _rows(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of equal length as matrices, some thousand rows at a time, with the
    number of the first."""
    for lo in range(0, len(vectors), ROWS_AT_ONCE):
        part = vectors.slice(lo, ROWS_AT_ONCE)
        yield lo, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of`` over all vectors, flat. Each task adds up its own; what meets
    is one value per task and cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _rows(batch.column(0)):
                total = of(x) if total is None else total + of(x)
        if total is not None:
            flat = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per row with a usable vector and per component, by falling variance: the key,
    component (from 1), n (distinct vectors), deviation (the squared distance from their
    mean in steps, times n squared), whitened, explained (share of the variance) and
    identity_error (how far the covariance of all whitened vectors is from identity).

    A row is left out if its vector is missing, empty, holds a missing or non-finite
    entry, or has another length than most distinct vectors (the longer length where
    two are equally usual). Rows that repeat stay, but count once for the components.
    Where the vectors do not vary in a component, whitened is null; a deviation too
    large for a long is null, too. No usable vectors give no rows."""
    whole = embeddings.select(F.col(key).alias("key"), steps(vector).alias("x")).filter(F.size("x") > 0)
    distinct = stored(whole.select("x").distinct(), "vectors")
    by_length = distinct.groupBy(F.size("x").alias("length")).count()
    usual = by_length.agg(F.max(F.struct("count", "length")).alias("most")).first()["most"]
    n, length = (usual["count"], usual["length"]) if usual else (0, 0)
    fit = distinct.filter(F.size("x") == length)

    # n * x - S is exact in whole numbers, so centring loses nothing.
    sums = _summed(fit, lambda x: x.sum(axis=0), "long").astype(np.int64)
    covariance = _summed(fit, lambda x: (lambda c: c.T @ c)((n * x - sums) / n), "double").reshape(length, length) / max(n, 1)
    variances, directions = eigen(covariance)
    total = float(np.trace(covariance))
    count = min(components, length)
    varies = variances[:count] > LEAST_SHARE * total
    turn = np.where(varies, directions[:, :count] / np.sqrt(np.where(varies, variances[:count], 1.0)), 0.0)
    found = _summed(fit, lambda x: (lambda z: z.T @ z)((n * x - sums) / n @ turn), "double").reshape(count, count) / max(n, 1)
    error = float(np.abs(found - np.diag(varies.astype(float))).max(initial=0.0))
    shares = variances[:count] / total if total else np.zeros(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, x in _rows(batch.column(1)):
                apart = n * x - sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                whitened = apart / n @ turn
                at = pa.array(np.repeat(np.arange(len(x)), count))
                columns = [
                    batch.column(0).slice(lo, len(x)).take(at),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    deviation.take(at),
                    pa.array(whitened.ravel(), mask=np.tile(~varies, len(x))),
                    pa.array(np.tile(shares, len(x))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "deviation", "whitened", "explained"])

    kind = whole.schema["key"].dataType.simpleString()
    rows = whole.filter(F.size("x") == length).mapInArrow(run, f"key {kind}, component int, deviation long, whitened double, explained double")
    return rows.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
