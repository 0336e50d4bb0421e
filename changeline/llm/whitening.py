"""Whitening of vectors by shifted CholeskyQR.

The centred vectors are the rows of a matrix that is too tall for one task.
Only its Gram matrix, of the vectors' dimension squared, is ever brought
together.  Its Cholesky factor makes the columns nearly orthogonal, by a
triangular solve of each row; a shift keeps the first factor computable
however ill-conditioned the columns are, and further passes make them
orthogonal to double precision.  The singular value decomposition of all
factors' product then has the components of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.top_products import quantise
from changeline.session import configure

PASSES = 3
NOISE = 1e-13  # components of less than this share of the largest deviation, per dimension, have none of their own


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned from ``count`` vectors.

    Their mean is ``pivot`` + ``offset``; the two are kept apart because
    their sum would round off small deviations from a large mean.
    ``components`` has one unit vector per row, by falling ``variances``.
    """

    count: int
    pivot: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centre(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.pivot) - self.offset

    def apply(self, rows: np.ndarray, most: int | None = None) -> np.ndarray:
        return self.centre(rows) @ (self.components[:most] / np.sqrt(self.variances[:most, None])).T


def add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """Sum of ``part`` (a matrix of ``columns`` columns) over blocks of the rows of ``vector``.

    Every task adds up its own blocks, and Spark those of all tasks, row by row.
    """

    def block_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for frame in frames:
            if len(frame):
                total = total + part(np.stack(frame["vector"]).astype(np.float64))
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "task": TaskContext.get().partitionId(), "sums": list(total)})

    def row_sum(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("task")  # so that every run rounds alike
        return pd.DataFrame({"row": ordered["row"].iloc[:1], "sums": [np.stack(ordered["sums"]).sum(axis=0)]})

    sums = vectors.select("vector").mapInPandas(block_sums, "row int, task int, sums array<double>")
    found = sums.groupBy("row").applyInPandas(row_sum, "row int, sums array<double>").collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.row)]).reshape(-1, columns)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with X @ factor = rows, for an upper triangular factor."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Components of all rows of ``vector``, which have finite entries.

    Vectors of another than the commonest length (the longer one, if tied)
    don't count; nor do nulls.  Repeated rows count each.  None without any
    vector; equal vectors have no components.
    """
    configure(vectors.sparkSession)
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"), F.min("vector").alias("pivot"))
    found = sizes.orderBy(F.desc("n"), F.desc("dim")).first()
    if found is None:
        return None
    n, dim, pivot = found.n, found.dim, np.array(found.pivot, np.float64)
    rows = vectors.where(F.size("vector") == dim)
    offset = add_up(rows, lambda x: (x - pivot).sum(axis=0, keepdims=True), dim)[0] / n
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = (x - pivot) - offset
        for factor in factors:
            x = solve_rows(x, factor)
        return x.T @ x

    product, total = np.eye(dim), 0.0
    for turn in range(PASSES):
        found = add_up(rows, gram, dim)
        if turn == 0:
            total = float(np.trace(found)) / n
            if total == 0:
                return Whitening(n, pivot, offset, np.empty((0, dim)), np.empty(0), 0.0)
        if turn < PASSES - 1:
            shift = 11 * (n * dim + dim * (dim + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(found, 2)
            factors.append(np.linalg.cholesky(found + shift * np.eye(dim)).T)
            product = factors[-1] @ product
        else:
            # A symmetric root is as good a last factor, and exists if some columns depend on others.
            values, basis = np.linalg.eigh(found)
            product = np.sqrt(np.maximum(values, 0))[:, None] * basis.T @ product
    _, deviations, components = np.linalg.svd(product)
    kept = deviations > NOISE * dim * deviations[0]
    return Whitening(n, pivot, offset, components[kept], deviations[kept] ** 2 / n, total)


def whiten(vectors: DataFrame, model: Whitening, most: int | None = None) -> DataFrame:
    """``vectors`` with a column ``whitened``, which replaces one of that name.

    It has up to ``most`` uncorrelated entries of variance 1, those of the
    largest components first; null for null vectors and those of another length.
    """

    @F.pandas_udf("array<double>")
    def project(vector: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(vector).astype(np.float64), most)) if len(vector) else [], dtype=object)

    same = F.size("vector") == len(model.pivot)
    usable = F.when(same, F.col("vector")).otherwise(F.array_repeat(F.lit(0.0), len(model.pivot)))
    return vectors.withColumn("whitened", F.when(same, project(usable)))


def identity_error(vectors: DataFrame, model: Whitening, most: int | None = None) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = len(model.variances[:most])
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x, most)
        return white.T @ white

    found = add_up(vectors.where(F.size("vector") == len(model.pivot)), products, size)
    return float(np.abs(found / model.count - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str, most: int = 32) -> DataFrame:
    """The 32 largest whitened components of every vector, in units of 1/64 and far from the origin.

    ``deviation`` is the exact squared distance from the mean, times the squared number of vectors.
    """
    found = quantise(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 64)
    vectors = found.withColumn("vector", F.transform("vector", lambda v: v + 1_000_000))
    model = fit_whitening(vectors)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = model.count
    sums = F.array(*[F.lit(n * int(p) + round(o * n)) for p, o in zip(model.pivot, model.offset, strict=True)])
    apart = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: n * x - s)
    white = whiten(vectors, model, most).withColumns({
        "n": F.lit(n).cast("long"), "deviation": F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: a + d * d),
        "identity_error": F.lit(identity_error(vectors, model, most)),
    })
    shares = F.array(*[F.lit(float(v) / model.total_variance) for v in model.variances[:most]])
    rows = white.select("vec_id", "n", "deviation", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return rows.withColumns({"component": F.col("at") + 1, "explained": shares[F.col("at")]}).select(*columns)
