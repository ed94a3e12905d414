"""Whitening of embeddings: principal components of equal variance.

Entries are rounded down to steps of 1/STEPS, so that sums over any number of
vectors are exact and do not depend on their order.  The components come from
the covariance of the distinct vectors; Spark adds up its parts, and only
matrices sized by the vectors' length reach the driver, where contour integration
finds the largest components.

Defined results: null vectors and those with null or non-finite entries are left
out; repeated rows count once in the fit and are all returned; vectors of each
length are fitted by themselves; ties in variance are broken in some way, the
same for all rows.  A component without variance has no values.  A deviation
beyond the range of a long is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.contour_eigen import largest_eigenpairs
from aulaspark.session import write_table

STEPS = 256
COMPONENTS = 4
# Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-13
_LONG = 2**63 - 1


class Fit(NamedTuple):
    """What whitens vectors of one length: their number, exact sums, the
    projection, each component's share of the variance, and how far the whitened
    vectors' covariance is from the identity."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


def _steps(vectors: DataFrame, embedding: str, keep: list[str]) -> DataFrame:
    """``keep`` and the rounded entries of usable vectors, as longs in binary."""
    given = vectors.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col(embedding).cast("array<double>").alias("vector"))

    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            sizes = column.value_lengths().fill_null(0).to_numpy()
            entries = column.flatten().to_numpy(zero_copy_only=False)
            usable = column.is_valid().to_numpy(zero_copy_only=False)
            usable[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(entries)]] = False
            with np.errstate(over="ignore"):
                steps = np.floor(entries[np.repeat(usable, sizes)] * STEPS)
            # A long holds no more than 2 ** 63 - 1.
            whole = np.where(steps >= 2.0**63, _LONG, np.clip(steps, -(2.0**63), 2.0**62 * 1.9999999999999998).astype("<i8"))
            ends = np.concatenate(([0], np.cumsum(sizes[usable]))) * 8
            packed = pa.Array.from_buffers(pa.binary(), int(usable.sum()), [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(whole.astype("<i8").tobytes())])
            kept = [c.filter(pa.array(usable)) for c in batch.columns[: len(keep)]]
            yield pa.RecordBatch.from_arrays([*kept, packed], names=[*batch.schema.names[:-1], "steps"])

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in given.schema.fields[:-1])
    return given.mapInArrow(round_down, f"{kinds}steps binary")


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes = np.array([len(v.as_buffer()) for v in column], np.int64) // 8
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        taken = column.take(pa.array(rows))
        yield rows, np.frombuffer(b"".join(v.as_buffer() for v in taken), "<i8").reshape(len(rows), size)


def _sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """By length: the number of vectors and the exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                # The halves of longs stay within a long when added up.
                part = np.stack([np.full(x.shape[1], len(x)), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + part
        for size, (n, high, low) in totals.items():
            columns = [np.full(size, size), np.arange(size), n, high, low]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "entry", "n", "high", "low"])

    parts = vectors.select("steps").mapInArrow(add, "size long, entry long, n long, high long, low long")
    out: dict[int, tuple[int, list[int]]] = {}
    for r in parts.groupBy("size", "entry").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")]).orderBy("size", "entry").collect():
        out.setdefault(r["size"], (r["n"], []))[1].append((r["high"] << 32) + r["low"])
    return out


def _covariances(vectors: DataFrame, fits: dict[int, Fit]) -> dict[int, np.ndarray]:
    """By length: the covariance of the projected, centred vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(fits)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                y = project(x, shared.value[x.shape[1]])
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + y.T @ y
        for size, total in totals.items():
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), size)), pa.array(np.arange(len(total))), rows], names=["size", "entry", "products"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(table["products"].to_pylist(), axis=0)
        return pa.table({"size": table["size"][:1], "entry": table["entry"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "size long, entry long, products array<double>"
    rows = vectors.select("steps").mapInArrow(multiply, schema).groupBy("size", "entry").applyInArrow(add, schema)
    out: dict[int, list] = {}
    for r in rows.orderBy("size", "entry").collect():
        out.setdefault(r["size"], []).append(r["products"])
    return {size: np.array(m) / fits[size].n for size, m in out.items()}


def project(x: np.ndarray, fit: Fit) -> np.ndarray:
    """Centred vectors in the directions of the fit."""
    return (x - np.array([s / fit.n for s in fit.sums])) @ fit.projection


def deviations(x: np.ndarray, fit: Fit) -> list[int | None]:
    """Sum over the entries of (n * x - sum) ** 2, exactly."""
    largest = fit.n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, fit.sums))
    if largest * largest * x.shape[1] <= _LONG:
        return ((fit.n * x - np.array(fit.sums)) ** 2).sum(axis=1).tolist()
    exact = ((fit.n * x.astype(object) - np.array(fit.sums, object)) ** 2).sum(axis=1)
    return [v if v <= _LONG else None for v in exact.tolist()]


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """By vector length, the largest components of the ``distinct`` vectors."""
    plain = {size: Fit(n, sums, np.eye(size), np.zeros(0)) for size, (n, sums) in _sums(distinct).items()}
    fits = {}
    for size, covariance in _covariances(distinct, plain).items():
        variance, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
        varies = variance > NO_VARIANCE * max(variance.max(initial=0.0), np.finfo(float).tiny)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1.0)), 0.0)
        whole = float(np.trace(covariance))
        explained = np.where(varies, variance / (whole or 1.0), 0.0)
        fits[size] = plain[size]._replace(projection=directions * scale, explained=explained)
    for size, covariance in _covariances(distinct, fits).items():
        varies = fits[size].explained > 0
        if varies.any():
            error = np.abs(covariance - np.eye(len(covariance)))[np.ix_(varies, varies)].max()
            fits[size] = fits[size]._replace(identity_error=float(error))
    return fits


def whiten(vectors: DataFrame, vector_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: vec_id, component (from 1), n, deviation,
    whitened, explained and identity_error."""
    # A third of all rows may be copies of one vector; they are put together
    # before the shuffle.
    distinct = write_table(_steps(vectors, embedding, []).distinct(), "distinct-vectors")
    shared = vectors.sparkSession.sparkContext.broadcast(fit_whitening(distinct, components))
    given = _steps(vectors, embedding, [vector_id])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _by_length(batch.column(1)):
                fit = shared.value[x.shape[1]]
                found, count = project(x, fit), fit.projection.shape[1]
                varies = np.tile(fit.explained > 0, len(rows))
                every = np.repeat(np.arange(len(rows)), count)
                columns = [
                    batch.column(0).take(pa.array(rows[every])), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(every), fit.n)), pa.array(deviations(x, fit), pa.int64()).take(pa.array(every)),
                    pa.array(found.ravel(), mask=~varies), pa.array(np.tile(fit.explained, len(rows))),
                    pa.array([fit.identity_error] * len(every), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(
        apply, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
