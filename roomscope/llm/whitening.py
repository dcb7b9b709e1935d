"""Whiten embeddings with exact covariances.

Vectors are rounded down to steps of 1/64.  Their covariance is worked out in
whole numbers from bit planes: every bit of every dimension, over a block of
vectors, is packed into machine words.  The number of vectors that have two
given bits is the number of ones in the AND of their planes, and these numbers,
weighted by the bits' values, add up to the products of all pairs of dimensions.
So the result doesn't depend on the order or the grouping of the vectors, and
nothing is lost before the one division at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS_PER_UNIT = 64
COMPONENTS = 16
# Vectors whose bit planes are compared at once.
BLOCK_ROWS = 1 << 15
# Bits' weights are collected in parts of this many binary digits, so that a
# part's sum stays a long for up to 2^40 vectors.
PART_BITS = 22
# Steps further from zero than this are cut to it.
FURTHEST = 1 << 61


class Whitening(NamedTuple):
    """A fitted whitening: ``n`` different vectors with the per-dimension ``low``
    and ``sums`` of steps above it, the unit ``components`` (a row each, by
    falling variance), their ``variances``, the ``explained`` shares of the whole
    variance, and the largest error of the whitened vectors' covariance."""

    n: int
    low: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether the vector has entries and all of them are finite numbers."""
    infinite = F.lit(float("inf")).cast("double")
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < infinite)), F.lit(False))


def _steps(vectors: pa.Array) -> np.ndarray:
    """Whole steps of vectors of one length, a row for each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(flat * STEPS_PER_UNIT), -FURTHEST, FURTHEST)
    return steps.astype(np.int64).reshape(len(vectors), -1)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low = high = None
    for batch in batches:
        if batch.num_rows:
            steps = _steps(batch.column(0))
            low = steps.min(axis=0) if low is None else np.minimum(low, steps.min(axis=0))
            high = steps.max(axis=0) if high is None else np.maximum(high, steps.max(axis=0))
    if low is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(low)), pa.int32()), pa.array(low), pa.array(high)],
                                         ["dim", "low", "high"])


def _packed_type(low: np.ndarray, high: np.ndarray) -> np.dtype:
    """The narrowest type that holds every step above the lowest."""
    return np.min_scalar_type(max(int(h) - int(l) for l, h in zip(low, high)))


def bit_plane_products(steps: np.ndarray, bits: np.ndarray) -> dict[int, np.ndarray]:
    """The products of all pairs of columns of ``steps``, summed over its rows.

    ``steps`` are unsigned, column i of at most ``bits[i]`` binary digits.  The
    result maps a part number p to a matrix, whose entries count 2^(p *
    ``PART_BITS``) each; only entries on and above the diagonal are filled.
    """
    planes, column, place = [], [], []
    for i, width in enumerate(bits):
        for b in range(width):
            planes.append(np.packbits((steps[:, i] >> steps.dtype.type(b)) & steps.dtype.type(1)))
            column.append(i), place.append(b)
    packed = np.zeros((len(planes), -(-len(planes[0]) // 8) * 8), np.uint8)
    packed[:, :len(planes[0])] = planes
    words, column, place = packed.view(np.uint64), np.array(column), np.array(place)
    products: dict[int, np.ndarray] = defaultdict(lambda: np.zeros((len(bits), len(bits)), np.int64))
    for p in range(len(words)):
        first = np.searchsorted(column, column[p])
        both = np.bitwise_count(words[first:] & words[p]).sum(axis=1, dtype=np.int64)
        weight = place[first:] + place[p]
        for part in np.unique(weight // PART_BITS):
            own = weight // PART_BITS == part
            np.add.at(products[int(part)][column[p]], column[first:][own], both[own] << (weight[own] % PART_BITS))
    return products


def _scatter(batches: Iterator[pa.RecordBatch], low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bit-plane products of packed vectors.  One more column, of ones, brings
    the columns' sums and the number of vectors."""
    packed_type = _packed_type(low, high)
    bits = np.array([int(h - l).bit_length() for l, h in zip(low.tolist(), high.tolist())] + [1])
    totals: dict[int, np.ndarray] = {}
    held: list[np.ndarray] = []

    def add() -> None:
        rows = np.concatenate(held)
        rows = np.concatenate([rows, np.ones((len(rows), 1), packed_type)], axis=1)
        for part, matrix in bit_plane_products(rows, bits).items():
            totals[part] = totals[part] + matrix if part in totals else matrix
        held.clear()

    for batch in batches:
        data = b"".join(batch.column(0).to_pylist())
        held.append(np.frombuffer(data, packed_type).reshape(-1, len(low)))
        if sum(map(len, held)) >= BLOCK_ROWS:
            add()
    if sum(map(len, held)):
        add()
    for part, matrix in totals.items():
        i, j = np.nonzero(matrix)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.full(len(i), part), pa.int32()),
             pa.array(matrix[i, j])], ["i", "j", "part", "total"])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the different vectors of the column ``vector``, all
    usable and of one length; None if there are none.

    Only totals per pair of dimensions come to the driver.
    """
    ranges = vectors.select("vector").mapInArrow(_ranges, "dim int, low long, high long")
    ranges = ranges.groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dim").toPandas()
    if ranges.empty:
        return None
    low, high = ranges["low"].to_numpy(), ranges["high"].to_numpy()
    packed_type = _packed_type(low, high)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (_steps(batch.column(0)).view(np.uint64) - low.view(np.uint64)).astype(packed_type)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in rows], pa.binary())], ["packed"])

    different = vectors.select("vector").mapInArrow(pack, "packed binary").distinct()
    parts = different.mapInArrow(lambda batches: _scatter(batches, low, high), "i int, j int, part int, total long")
    products = [[0] * (len(low) + 1) for _ in range(len(low) + 1)]
    for row in parts.groupBy("i", "j", "part").agg(F.sum("total").alias("total")).collect():
        value = row["total"] << (PART_BITS * row["part"])
        products[row["i"]][row["j"]] += value
        if row["i"] != row["j"]:
            products[row["j"]][row["i"]] += value
    return _fitted(products, low, components)


def _fitted(products: list[list[int]], low: np.ndarray, components: int) -> Whitening:
    *rows, ones = products
    n, sums = ones[-1], ones[:-1]
    # Centred in whole numbers; the division rounds once.
    covariance = np.array([[(n * row[j] - sums[i] * sums[j]) / (n * n) for j in range(len(sums))]
                           for i, row in enumerate(rows)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    # What rounding leaves of a variance of zero.
    values = np.where(values > max(values[0], 0) * len(sums) * np.finfo(float).eps, values, 0.0)
    found = vectors[values > 0].astype(np.longdouble) / np.sqrt(values[values > 0])[:, None]
    error = np.abs(found @ covariance @ found.T - np.eye(len(found)))
    trace = np.trace(covariance)
    return Whitening(n, low, np.array(sums, dtype=object), vectors, values,
                     values / trace if trace else np.zeros(len(values)), float(error.max()) if len(found) else 0.0)


def _deviations(steps: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Exact squared distances from the mean, times n squared; None beyond a long."""
    largest = max(abs(int(v)) for v in (steps.min(), steps.max())) * fitted.n + max(map(abs, fitted.sums))
    if largest * largest * steps.shape[1] < 1 << 63:
        away = fitted.n * steps - fitted.sums.astype(np.int64)
        return (away * away).sum(axis=1).tolist()
    exact = ((fitted.n * steps.astype(object) - fitted.sums) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """Each row's ``vec_id`` with its ``vector`` in every component: a row for
    each, with ``component`` from 1, ``deviation`` and ``whitened``."""
    mean = np.array([s / fitted.n for s in fitted.sums])
    scale = np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = (_steps(batch.column(1)).view(np.uint64) - fitted.low.view(np.uint64)).view(np.int64)
            k = len(scale)
            along = (steps - mean) @ fitted.components.T
            whitened = np.divide(along, scale, out=np.full(along.shape, np.nan), where=scale > 0).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(steps)), k))),
                pa.array(np.tile(np.arange(1, k + 1), len(steps)), pa.int32()),
                pa.array(_deviations(steps, fitted), pa.int64()).take(pa.array(np.repeat(np.arange(len(steps)), k))),
                pa.array(whitened, mask=np.isnan(whitened)),
            ], ["vec_id", "component", "deviation", "whitened"])

    return rows.select("vec_id", "vector").mapInArrow(
        project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, deviation long, whitened double")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit a whitening to ``embedding`` and apply it to each row.

    A row for each usable row and component: ``vec_id``, ``component``, the number
    ``n`` of different vectors, ``deviation`` (squared distance from their mean in
    steps, times n squared; null beyond a long), the ``whitened`` value, the share
    of the variance that the component has (``explained``) and ``identity_error``.

    Rows whose vector is null, empty, or holds a null or an entry that isn't
    finite are left out.  So are vectors of another length than most, of equally
    frequent lengths than the longest.  Repeated rows stay, but count once in the
    fit.  A component without variance has a null ``whitened``.  Other columns
    are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == F.lit(lengths["length"] if lengths else 0))
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame(
            [], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
                "whitened double, explained double, identity_error double")
    share = F.element_at(F.array(*map(F.lit, fitted.explained.tolist())), F.col("component"))
    return whiten(rows, fitted).select(
        "vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All stored embeddings, whitened."""
    return whiten_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))
