"""Whitening of embeddings: rotate and scale them so that components are uncorrelated and of variance one.

Tasks reduce their centred rows block by block to a triangular factor (QR), and
factors merge in groups until a few are left, whatever the number of rows.  The
singular values and directions of the last factor are those of all centred rows; no
covariance is formed, which would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bidiagonal import right_singular
from quarry.llm.storage import shared, stored

MERGED_AT_ONCE = 16


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "sums": [_matrix(batch["vector"]).sum(axis=0)]})


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _one_row(triangle: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"triangle": [triangle.ravel()]})


@dataclass
class Whitening:
    """The number and sums of the rows, and the ``variances`` and ``directions`` (columns) of the components."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Exact differences from the mean, times the number of rows."""
        return vectors * self.rows - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.rows @ (self.directions / np.sqrt(self.variances))


def _reduce(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, triangle = sent.value, None
        for batch in batches:
            if len(batch):
                rows = centre.deviations(_matrix(batch["vector"])) / centre.rows
                triangle = _triangle(rows if triangle is None else np.concatenate([triangle, rows]))
        if triangle is not None:
            yield _one_row(triangle)
    return run


def _merge(width: int) -> Callable:
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        stacked = np.concatenate([np.asarray(t).reshape(-1, width) for t in group["triangle"].to_numpy()])
        return pa.Table.from_batches([_one_row(_triangle(stacked))]).append_column("part", pa.array([key[0].as_py()]))
    return run


def learn_whitening(vectors: DataFrame, most: int = 32, vector_column: str = "vector") -> Whitening:
    """Learn from all rows of a column of whole-number vectors (``array<long>``) of one length.

    Whole numbers make sums exact in any order; the number of rows times an entry
    must fit in 64 bits.  There are at most ``most`` components, fewer if the rows span fewer
    dimensions, and none without rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(vector_column).alias("vector"))
    sums = (vectors.mapInArrow(_sums, "n long, sums array<long>").select("n", F.posexplode("sums").alias("at", "part"))
            .groupBy("at").agg(F.sum("n").alias("n"), F.sum("part").alias("sum")).orderBy("at").collect())
    if not sums:
        return Whitening(0, np.empty(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0)
    width = len(sums)
    centre = Whitening(sums[0]["n"], np.array([r["sum"] for r in sums], np.int64), np.empty(0), np.empty((width, 0)), 0.0)
    triangles = stored(vectors.mapInArrow(_reduce(shared(spark, centre)), "triangle array<double>")
                       .withColumn("part", F.spark_partition_id().cast("long")), "triangles")
    while triangles.count() > MERGED_AT_ONCE:
        group = F.floor(F.col("part") / MERGED_AT_ONCE).alias("group")
        triangles = stored(triangles.groupBy(group).applyInArrow(_merge(width), "triangle array<double>, part long"), "triangles")
    last = _triangle(np.concatenate([np.array(r["triangle"]).reshape(-1, width) for r in triangles.collect()]))
    square = np.zeros((width, width))
    square[:len(last)] = last
    squares, directions, total = right_singular(square, most)
    return Whitening(centre.rows, centre.sums, squares / centre.rows, directions, total / centre.rows)


def _components(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Whitening = sent.value
        for batch in batches:
            vectors = _matrix(batch["vector"])
            squared = np.square(model.deviations(vectors)).sum(axis=1)
            flat = model.whitened(vectors) if len(batch) else np.empty((0, len(model.variances)))
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(squared), pa.ListArray.from_arrays(bounds, flat.ravel())],
                ["row", "deviation", "whitened"])
    return run


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            rows = _matrix(batch["whitened"])
            total = total + rows.T @ rows
    if not np.isscalar(total):
        yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})


def whiten(vectors: DataFrame, model: Whitening, vector_column: str = "vector") -> DataFrame:
    """Add ``whitened``, the components of each row, and ``deviation``.

    The latter is the exact squared distance from the mean, times the squared number of rows.
    The two replace columns of their names.
    """
    kept = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    rows = vectors.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(vector_column).alias("vector"))
    return rows.mapInArrow(_components(shared(vectors.sparkSession, model)),
                           f"row {rows.schema['row'].dataType.simpleString()}, deviation long, whitened array<double>"
                           ).select("row.*", "deviation", "whitened")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """By how much the covariance of the whitened rows differs from the identity, at most."""
    sums = (whitened.select("whitened").mapInArrow(_products, "products array<double>")
            .select(F.posexplode("products").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum"))
            .orderBy("at").toPandas())
    size = len(model.variances)
    return float(np.abs(sums["sum"].to_numpy().reshape(size, size) / model.rows - np.eye(size)).max(initial=0.0))
