"""Exact top-k search by inner product, with pruning of whole blocks of vectors.

The vectors are cut into blocks of consecutive ids.  A block knows the largest
and the smallest value of each component (the term), so the sum of a query's
best products with them bounds every score in the block.  A query visits the
blocks in the order of these bounds, scores each through the block's own matrix
and stops at the first block whose bound lies below the k-th best score so far.

The queries are cut into blocks too.  Each block of queries meets each large
part of the vectors in one task, and the parts' best rows are merged.

Scores are exact 64-bit integers; ties go to the smaller id.  Vectors that are
null, empty or hold null or non-finite components take no part, nor do vectors
of a length other than the query's.  With fewer than ``k`` candidates a query
gets all of them.  Vectors with a repeated id count each on its own.  A query
row that repeats is asked once; different queries that share an id get their
``k`` best each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 16_384  # vectors in a task
QUERIES = 4_096  # queries in a task
BLOCK = 128  # vectors in a block
EXACT = float(1 << 53)  # below this, sums of products are exact as doubles


def quantized(vector: Column, steps: int = 1024) -> Column:
    """``floor(steps * x)`` of every component as long; null where the vector takes no part."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    values = F.transform(vector, lambda x: F.floor(F.lit(float(steps)) * x.cast("double")).cast("long"))
    return F.when((F.size(vector) > 0) & ~odd, values)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query except its own id: ``query_id, rank, vec_id, score``.

    Both inputs have the columns ``vec_id`` (long) and ``vector`` (array of long).
    """
    vectors = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector")
    own_place = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    queries = (queries.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
               .withColumn("version", own_place))
    parts = _pieces(vectors.count(), PART)
    blocks = _pieces(queries.count(), QUERIES)

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Deal rows to ``n`` groups and copy them to each of the ``m`` groups on the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    left = spread(queries, "block", blocks, "part", parts).groupBy("part", "block")
    right = spread(vectors, "part", parts, "block", blocks).groupBy("part", "block")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [part for _, part in _by_length(asked, held, k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "version": [], "vec_id": [], "score": []}, dtype="int64")

    near = left.cogroup(right).applyInPandas(search, "query_id long, version long, vec_id long, score long")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _pieces(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def _by_length(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """Search among the vectors of each length."""
    sizes = held["vector"].map(len)
    for length, rows in asked.groupby(asked["vector"].map(len)):
        own = held[sizes == length].sort_values("vec_id", kind="stable")
        if len(own):
            found = _search(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()),
                            own["vec_id"].to_numpy(), np.stack(own["vector"].to_list()), k)
            asked_as = rows[["vec_id", "version"]].iloc[found.pop("query").to_numpy()].to_numpy()
            yield length, found.assign(query_id=asked_as[:, 0], version=asked_as[:, 1])


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    peak = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
    kind = np.float64 if peak < EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    out_query, out_id, out_score = [], [], []
    for row, query_id in enumerate(query_ids):
        best_scores, best_ids = np.zeros(0, kind), np.zeros(0, np.int64)
        for block in order[row]:
            if len(best_ids) == k and bounds[row, block] < best_scores[-1]:
                break
            at = slice(starts[block], starts[block] + BLOCK)
            scores, own = vectors[at] @ queries[row], ids[at]
            keep = own != query_id
            if len(best_ids) == k:
                keep &= scores >= best_scores[-1]
            if keep.any():
                scores, own = np.concatenate([best_scores, scores[keep]]), np.concatenate([best_ids, own[keep]])
                first = np.lexsort((own, -scores))[:k]
                best_scores, best_ids = scores[first], own[first]
        out_query.append(np.full(len(best_ids), row))
        out_id.append(best_ids)
        out_score.append(best_scores.astype(np.int64))
    return pd.DataFrame({"query": np.concatenate(out_query), "vec_id": np.concatenate(out_id),
                         "score": np.concatenate(out_score)})
