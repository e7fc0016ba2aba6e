"""Whitening of embeddings: uncorrelated components of equal variance, fitted on distinct vectors.

Large corpora repeat texts, so their embeddings repeat as well.  Vectors are rounded to a grid,
equal ones are grouped, and each distinct vector enters the covariance once, with its number of copies as weight (or
with weight one, so that copies do not bend the fit).  It is also whitened once; a join hands the result to all copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep

#: Grid steps in a unit, and what is added so that grid values are positive.
STEPS, SHIFT = 64, 1_000_000
#: Numbers of this size or more count as not finite; their sums would pass 64 bits.
HUGE = 2.0**40

_OUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """A fit: ``n`` vectors with the sums ``total``, and their components (columns) by falling ``variance``."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - total`` without rounding: whole means are taken off first, and Python's integers hold what 64 bits can't."""
        mean = self.total // self.n
        rest = x - mean
        if self.n * (float(np.abs(rest).max(initial=0)) + 1) * len(mean) ** 0.5 > 2**31:  # squares may pass 64 bits
            rest = rest.astype(object)
        return self.n * rest - (self.total - self.n * mean)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of grid vectors (rows); nan for a component along which nothing varies."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variance > 0, 1 / np.sqrt(self.variance), np.nan)
            return (self.centred(x) / self.n).astype(float) @ self.components * scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Each vector's squared length after ``centred``, exactly; null beyond 64 bits."""
        return pa.array([s if s < 2**63 else None for s in (self.centred(x) ** 2).sum(axis=1).tolist()], pa.int64())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the grid vector ``x`` of every row whose ``embedding`` holds numbers only."""
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < HUGE))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    return vectors.select(F.col("vec_id").cast("long"), F.when((F.size("embedding") > 0) & whole, grid).alias("x")).where("x is not null")


def weighted_sums(points: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The sum of ``times``, and that of ``column`` times ``times`` for each dimension; whole numbers are summed exactly."""
    sums = points.select("times", F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("times").alias("n"), F.sum(F.col("value") * F.col("times")).alias("total"))
    rows = sorted(tuple(r) for r in sums.collect())  # one row for each dimension
    return rows[0][1], np.array([r[2] for r in rows])


def covariance(points: DataFrame, column: str, n: int, total: np.ndarray) -> np.ndarray:
    """The weighted covariance (divisor ``n``) of ``column``; vectors are centred before they are multiplied."""
    d, middle = len(total), total // n if total.dtype.kind == "i" else 0.0
    rest = (total - n * middle) / n

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((d, d))
        for batch in batches:
            centred = _matrix(batch.column(0)) - middle - rest
            out += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(d), pa.int32()), "products": pa.array(list(out), pa.list_(pa.float64()))})

    partial = points.select(column, "times").mapInArrow(task, "at int, products array<double>")
    sums = partial.select("at", F.posexplode("products").alias("to", "value")).groupBy("at", "to").agg(F.sum("value").alias("value"))
    found = sums.toArrow()  # d * d rows
    out = np.zeros((d, d))
    out[found["at"].to_numpy(), found["to"].to_numpy()] = found["value"].to_numpy()
    return out / n


def fit_whitening(points: DataFrame, components: int) -> Whitening:
    """Fit on distinct grid vectors ``x`` with their weights ``times``."""
    n, total = weighted_sums(points, "x")
    spread = covariance(points, "x", n, total)
    variance, vectors = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-variance)[:components]
    trace, variance = np.trace(spread), variance[order]
    varies = variance > variance.max() * len(total) * np.finfo(float).eps
    return Whitening(n, total, vectors[:, order], np.where(varies, variance, 0.0), np.where(varies, variance, 0.0) / (trace or 1.0))


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """One row for each vector and component: see ``Whitening`` for ``n``, ``deviation``, ``whitened`` and ``explained``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows whose vector is null or empty, or holds a null or a
    number that is not finite (or beyond ``HUGE``), are left out, and so are vectors of another length than most (of equally common lengths,
    the longest counts).  Components are numbered from 1 by falling variance.  Along a component without variance
    ``whitened`` is null.  ``identity_error`` is the largest difference between the covariance of the result and the identity.
    Repeated rows and null ids are returned as often as they come; other columns are ignored; an empty table
    gives an empty result.  With ``count_copies`` off, copies of a vector count once in the fit.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors)
    lengths = sorted((r["count"], r["d"]) for r in rows.groupBy(F.size("x").alias("d")).count().collect())
    if not lengths:
        return spark.createDataFrame([], _OUT)
    rows = rows.where(F.size("x") == lengths[-1][1])
    times = F.count("*") if count_copies else F.lit(1).cast("long")
    points = keep(rows.groupBy("x").agg(times.alias("times")), "points")
    fit = fit_whitening(points, components)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            white = pa.array(list(fit.apply(x)), pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns, fit.deviations(x), white], names=["x", "times", "deviation", "white"])

    whitened = keep(points.mapInArrow(task, "x array<long>, times long, deviation long, white array<double>"), "whitened")
    used = np.flatnonzero(fit.variance > 0)
    error = 0.0
    if len(used):
        n, total = weighted_sums(whitened, "white")
        error = float(np.abs(covariance(whitened, "white", n, total)[np.ix_(used, used)] - np.eye(len(used))).max())
    explained = F.array(*map(F.lit, fit.explained.tolist()))
    found = rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("white").alias("at", "value"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"), F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in their 32 strongest components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
