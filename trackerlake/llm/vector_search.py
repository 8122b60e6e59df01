"""Exact top-k search by multi-resolution segment statistics.

Vectors are cut into segments. Means and deviations of the segments bound the
distance of two vectors from below, and so their inner product from above:
within one segment it is at most n * (mean * mean + deviation * deviation).
A few segments rule out most rows, more segments most of the others, and exact
products are computed for what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down.

    Vectors that are null, empty, or hold null or non-finite components are left
    out. Of rows that repeat an id, the largest vector counts.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
                   .where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & ~F.exists("v", broken))
                   .groupBy("vec_id").agg(F.max("v").alias("v"))
                   .select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v")))


def segment_statistics(v: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment times the root of its length, side by side."""
    at = np.unique(np.linspace(0, v.shape[1], segments + 1).astype(int)[:-1])
    n = np.diff(np.append(at, v.shape[1]))
    total, squares = np.add.reduceat(v, at, axis=1), np.add.reduceat(v * v, at, axis=1)
    return np.hstack([total / np.sqrt(n), np.sqrt(np.maximum(squares - total ** 2 / n, 0))])


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] < 2 ** 53:
        return q @ x.T
    exact = q.astype(object) @ x.astype(object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1)


def block_search(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int,
                 resolutions=RESOLUTIONS) -> list[tuple[int, int, int]]:
    """(query, row, score) of the ``k`` best rows of a block for each query; ``x_ids`` ascend."""
    own = q_ids[:, None] == x_ids[None, :]
    floor = np.full(len(q), -np.inf)
    alive, columns = ~own, np.arange(len(x))
    for level, segments in enumerate(resolutions):
        bound = segment_statistics(q, segments) @ segment_statistics(x[columns], segments).T
        slack = 1 + 1e-9 * np.abs(bound).max(initial=0)
        if level == 0 and len(x) > k + 1:
            # The rows of the best bounds give a first score that the answer must reach.
            likely = np.argpartition(-np.where(own, -np.inf, bound), k - 1, axis=1)[:, :k]
            floor = np.einsum("id,ikd->ik", q, x[likely]).min(1)
        alive &= bound >= floor[:, None] - slack
        some = alive.any(0)
        columns, alive = columns[some], alive[:, some]
    score = _products(q, x[columns])
    order = np.argsort(np.where(alive, -score, np.inf).astype(float if score.dtype != object else object), axis=1, kind="stable")[:, :k]
    return [(int(q_ids[i]), int(x_ids[columns[j]]), int(score[i, j])) for i in range(len(q)) for j in order[i] if alive[i, j]]


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096, least_blocks: int = 32) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    Both inputs are (vec_id, v) with whole-number vectors, as from
    :func:`whole_vectors`. A query's own id is no answer; ties go to the smaller
    id; only vectors of equal length are compared. Both sides are dealt into
    blocks of about ``block`` rows, and every pair of blocks is one task's work,
    so a task's memory does not grow with the input.
    """
    row_blocks = max(least_blocks, -(-rows.count() // block))
    query_blocks = max(1, -(-queries.count() // block))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("width", "row_block", "query_block")

    def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), flat.reshape(len(table), -1).astype(float)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (x_ids, x), (q_ids, q) = numbers(left), numbers(right)
            for at in range(0, len(q), 512):
                found += block_search(q[at:at + 512], q_ids[at:at + 512], x, x_ids, k)
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = (dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
            .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
