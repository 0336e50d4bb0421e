"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors are grouped into buckets of similar length, longest first.  For a
query and a bucket, the score to beat divided by both lengths is a local
cosine threshold.  Where it is above 1 the bucket is skipped (length
pruning); where it is high, a vector can only pass if its share along the
query's heaviest coordinates is large enough (coordinate pruning).  What
remains is verified by exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.session import checkpoint_root

FOCUS = 8  # coordinates that coordinate pruning looks at
STEEP = 0.6  # local cosine threshold from which it pays


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x) as doubles.

    Rows with a null id, no vector, or a null, NaN or infinite component are
    left out; repeated rows stay.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _blocks(vectors: DataFrame, rows: int, by_length: bool) -> DataFrame:
    """Pack vectors of one dimension into blocks of up to ``rows`` rows.

    ``part`` numbers the tasks that packed them, from 0.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    sized = vectors.select("vec_id", "vector", F.size("vector").alias("dim"), length.alias("length"))
    n = max(1, -(-sized.count() // rows))
    order = F.col("length").desc() if by_length else F.col("vec_id")
    spread = sized.repartitionByRange(n, "dim", order, "vec_id")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for frame in frames:
            for dim, same in frame.groupby("dim"):
                for at in range(0, len(same), rows):
                    some = same.iloc[at : at + rows]
                    data = np.array(some["vector"].tolist(), np.float64).reshape(len(some), dim)
                    yield pd.DataFrame({
                        "part": [part], "dim": [dim], "longest": [some["length"].max()],
                        "ids": [some["vec_id"].to_numpy(np.int64).tobytes()], "data": [data.tobytes()],
                    })

    return spread.mapInPandas(pack, "part int, dim int, longest double, ids binary, data binary").checkpoint()


def _to_every_part(blocks: DataFrame, others: DataFrame) -> DataFrame:
    """A copy of each block for every part of ``others``, to meet it by an equi-join."""
    last = others.agg(F.max("part")).first()[0]
    return blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last or 0))))


def top_of_block(query_ids, queries, ids, data, k: int, floor: np.ndarray):
    """(query row, vector row, score) of every pair that may be in a query's top k.

    ``floor`` has a score for each query below which nothing is wanted.
    """
    q_len, v_len = np.linalg.norm(queries, axis=1), np.linalg.norm(data, axis=1)
    longest = v_len.max()
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(q_len * longest > 0, floor / (q_len * longest), np.where(floor > 0, np.inf, -np.inf))
    live = np.flatnonzero(cosine <= 1 + 1e-9)
    found = []
    steep = cosine[live] >= STEEP
    for q in live[steep]:
        head = np.argsort(-np.abs(queries[q]))[:FOCUS]
        along = data[:, head] @ queries[q, head]
        rest_q = np.sqrt(max(0.0, q_len[q] ** 2 - (queries[q, head] ** 2).sum()))
        rest_v = np.sqrt(np.maximum(0.0, v_len**2 - (data[:, head] ** 2).sum(axis=1)))
        rows = np.flatnonzero(along + rest_q * rest_v >= floor[q] - 1e-6 * (1 + abs(floor[q])))
        found.append((np.full(len(rows), q), rows, data[rows] @ queries[q]))
    flat = live[~steep]
    if len(flat):
        scores = queries[flat] @ data.T
        at, rows = np.nonzero(scores >= floor[flat, None])
        found.append((flat[at], rows, scores[at, rows]))
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    q, rows, score = (np.concatenate(x) for x in zip(*found, strict=True))
    other = query_ids[q] != ids[rows]
    q, rows, score = q[other], rows[other], score[other]
    order = np.lexsort((ids[rows], -score, q))
    q, rows, score = q[order], rows[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], rows[rank < k], score[rank < k]


def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 4096, query_rows: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both inputs have whole-number (vec_id, vector); of rows with one id the
    smallest vector counts.  A query never meets its own id, ties go to the
    smaller id, and vectors of another dimension don't take part.  Blocks of
    queries meet blocks of vectors by an equi-join on the block's part.  A
    first pass over the bucket of the longest vectors gives each query the
    score that all other buckets have to beat.  Returns (query_id, rank,
    vec_id, score); no rows for empty inputs.
    """
    checkpoint_root(queries.sparkSession)
    held = _blocks(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), block_rows, True)
    asked = _blocks(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), query_rows, False)
    asked = asked.select("part", "dim", F.col("ids").alias("query_ids"), F.col("data").alias("queries"))
    longest = held.groupBy("dim").agg(F.max_by(F.struct("ids", "data"), "longest").alias("bucket")).select("dim", "bucket.*")

    def unpack(row):
        q_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
        return q_ids, np.frombuffer(row.queries).reshape(-1, row.dim), ids, np.frombuffer(row.data).reshape(-1, row.dim)

    def prime(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            floors = []
            for row in frame.itertuples():
                block = unpack(row)
                n = len(block[0])
                at, _, score = top_of_block(*block, k, np.full(n, -np.inf))
                lowest = np.full(n, np.inf)
                np.minimum.at(lowest, at, score)
                floors.append(np.where(np.bincount(at, minlength=n) == k, lowest, -np.inf).tobytes())
            yield frame[["dim", "query_ids", "queries"]].assign(floor=floors)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                q_ids, q, ids, v = unpack(row)
                at, rows, score = top_of_block(q_ids, q, ids, v, k, np.frombuffer(row.floor))
                yield pd.DataFrame({"query_id": q_ids[at], "vec_id": ids[rows], "score": score.astype(np.int64)})

    primed = asked.join(_to_every_part(longest, asked), ["part", "dim"]).mapInPandas(
        prime, "dim int, query_ids binary, queries binary, floor binary"
    ).checkpoint()
    found = _to_every_part(primed, held).join(held, ["part", "dim"]).mapInPandas(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best inner products for every hundredth vector, against all others."""
    vectors = quantise(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)
