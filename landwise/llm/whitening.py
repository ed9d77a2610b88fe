"""Whitening of embedding vectors along their refined principal components.

Vectors are put on a grid of whole numbers, so their sums and products are exact
in whatever order Spark adds them up.  Each distinct vector counts once, so hot
copies don't bend the result.  The covariance matrix is solved in single precision
first.  Matrix products in extended precision then correct all eigenvectors at
once (the iteration of Ogita and Aishima).  Eigenvalues too close for that
correction are taken apart by solving the small block that belongs to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.session import new_run_dir

GRID = 256
MAX_STEPS = 20
_EXACT_DOUBLE = 1 << 53
_PRECISION = float(np.finfo(np.longdouble).eps)


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def on_grid(vector: Column, grid: int) -> Column:
    return F.transform(vector, lambda c: F.floor(grid * c.cast("double")))


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` of whole numbers as Python integers, without rounding."""
    largest = [int(abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * len(a) < _EXACT_DOUBLE:
        return (a.astype(np.float64).T @ b.astype(np.float64)).astype(np.int64).astype(object)
    return a.astype(object).T @ b.astype(object)


def _moments(centre: list[int] | None, dimensions: int):
    """Sums of each task's vectors; with a ``centre``, products of what is left without it as well.

    Entry 0 of every vector is 1, so that products with it are the count and the sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 if centre is None else dimensions + 1, dimensions + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch) if centre is None else _matrix(batch) - np.array(centre)
                x = np.column_stack([np.ones(len(x), dtype=x.dtype), x])
                total += exact_product(x[:, :len(total)], x)
        i, j = np.triu_indices(len(total), m=dimensions + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(i, pa.int32()), pa.array(j, pa.int32()),
            pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])

    return run


def _summed(vectors: DataFrame, centre: list[int] | None, dimensions: int) -> np.ndarray:
    parts = vectors.mapInArrow(_moments(centre, dimensions), "i int, j int, value decimal(38,0)")
    out = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
    for row in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[row.i, row.j] = out[row.j, row.i] = int(row.value)
    return out


def _clusters(values: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Groups of two or more indices whose values follow each other by at most ``width``."""
    order = np.argsort(values, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(group) > 1:
            yield group


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix in extended precision."""
    a = a.astype(np.longdouble)
    size = float(np.linalg.norm(a.astype(np.float64), 2)) if len(a) else 0.0
    if not size:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    norm = lambda m: float(np.linalg.norm(m.astype(np.float64), 2))
    error = 64 * _PRECISION
    for _ in range(MAX_STEPS):
        off, s = one - x.T @ x, x.T @ a @ x
        off, s = (off + off.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(off))
        mixed = s - np.diag(np.diag(s))
        if abs(off).max() < error and abs(mixed).max() < error * size:
            break
        # Over a narrower gap, rounding errors would turn the vectors by too much.
        width = max(2 * (norm(mixed) + size * norm(off)), 4 * _PRECISION ** 0.5 * size)
        gap = values[None, :] - values[:, None]
        far = abs(gap) > width
        x = x + x @ np.where(far, (s + values[None, :] * off) / np.where(far, gap, 1), off / 2)
        for group in _clusters(values, width):
            # Shifted by their mean, eigenvalues that lie close together lie far apart for their size.
            own = x[:, group]
            block = own.T @ a @ own - values[group].mean() * (own.T @ own)
            if abs(block - np.diag(np.diag(block))).max() > error * size / 8:
                x[:, group] = own @ np.linalg.eigh((block / abs(block).max()).astype(np.float64))[1]
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned.  Rows of ``components`` are unit vectors, by falling
    ``variances``; ``explained`` is the part of the whole variance that each has."""

    grid: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _projector(n: int, sums: tuple[int, ...], components: np.ndarray, variances: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    mean = np.array([s / n for s in sums])
    return lambda x: (x - mean) @ components.T / np.sqrt(variances)


def _spread(project: Callable[[np.ndarray], np.ndarray], k: int):
    """Sums of the products of whitened vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                white = project(_matrix(batch))
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                          pa.array(total.ravel())], ["i", "j", "value"])

    return run


def fit(vectors: DataFrame, vector_column: str = "embedding", components: int | None = None,
        grid: int = GRID) -> Whitening | None:
    """Learn a whitening from every distinct vector.

    An entry c counts as the whole number ``floor(grid * c)``.  Vectors that are
    null, or hold a null or an entry that is no finite number, are left out, and so
    are those without the commonest number of entries.  Directions in which nothing
    varies have no component.  ``components`` limits how many are kept.  Only sums
    and products, as many as the square of the dimensions, come to the driver.
    Returns None if there is nothing to learn from.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whitening")
    vector = F.col(vector_column)
    (vectors.where(is_complete(vector) & (F.size(vector) > 0)).select(on_grid(vector, grid).alias("x"))
     .distinct().write.parquet(path))
    distinct = spark.read.parquet(path)
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    d = sizes["size"]
    distinct = distinct.where(F.size("x") == d)
    first = _summed(distinct, None, d)[0]
    n, sums = first[0], tuple(first[1:])
    products = _summed(distinct, [round(s / n) for s in sums], d)
    rest = products[0, 1:]
    exact = n * products[1:, 1:] - np.outer(rest, rest)
    covariance = np.array([[np.longdouble(str(v)) for v in row] for row in exact]).reshape(d, d) / np.longdouble(str(n * n))
    values, x = refined_eigenvectors(covariance)
    whole = np.trace(covariance)
    k = min(int((values > 1e-15 * whole).sum()), d if components is None else components)
    x = x[:, :k].T
    x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    sign = np.sign(np.take_along_axis(x, abs(x).argmax(axis=1)[:, None], axis=1)) if k else 1
    x, variances = (x * sign).astype(np.float64), values[:k].astype(np.float64)
    spread = np.eye(k)
    for row in (distinct.mapInArrow(_spread(_projector(n, sums, x, variances), k), "i int, j int, value double")
                .groupBy("i", "j").agg(F.sum("value").alias("value")).collect()):
        spread[row.i, row.j] = row.value / n
    return Whitening(grid, n, sums, x, variances, (values[:k] / whole).astype(np.float64),
                     float(abs(spread - np.eye(k)).max(initial=0)))


def _whiten(model: Whitening):
    project = _projector(model.n, model.sums, model.components, model.variances)
    k, sums = len(model.components), np.array(model.sums, dtype=object)
    square = int((sums * sums).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            whole = x if int(abs(x).max()) * int(max(abs(sums))) * len(sums) < 1 << 62 and abs(x).max() < 1 << 24 else x.astype(object)
            length = (whole * whole).sum(axis=1).astype(object)
            along = (whole * (sums if whole.dtype == object else sums.astype(np.int64))).sum(axis=1).astype(object)
            away = model.n * model.n * length - 2 * model.n * along + square
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(list(map(Decimal, away)), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k), pa.array(project(x).ravel())),
            ], ["id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the components of ``model``, to unit variance on each.

    Returns one row per complete vector of the model's size, repeated ones each
    time: the id, ``deviation`` (the exact squared distance from the mean, on the
    grid and times n squared) and ``whitened`` (one number per component).
    """
    vector = F.col(vector_column)
    rows = (vectors.where(is_complete(vector) & (F.size(vector) == len(model.sums)))
            .select(F.col(id_column).alias("id"), on_grid(vector, model.grid).alias("x")))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return rows.mapInArrow(_whiten(model), schema).withColumnRenamed("id", id_column)
