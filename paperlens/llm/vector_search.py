"""Exact top-k search by inner product with pivot-table elimination.

Candidates and queries are cut into blocks; every pair of blocks is searched on its own, and the best of
all blocks are merged. In a block the distances of all candidates to many pivots are computed once. By the
triangle inequality they bound the distance of a candidate to the query from below, hence the inner
product from above. Candidates are evaluated in the order of the bound until none that is left can reach
the k-th best score, so the result is exact.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paperlens.llm.workspace import Workspace

PIVOTS = 32
CANDIDATE_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 10
#: Blocks that even a small table is cut into, so that several tasks share the search.
LEAST_BLOCKS = 16


def quantize(embedding: Column, scale: int = 64) -> Column:
    """Each component as ``floor(scale * x)``; null for a null vector or one with a null or infinite component."""
    numbers = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


class PivotTable:
    """Candidates of one block with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int = PIVOTS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.pivots = self.vectors[np.linspace(0, len(ids) - 1, min(pivots, len(ids))).astype(int)]
        self.distances = np.ascontiguousarray(self._distances(self.vectors, self.squares).T)

    def _distances(self, vectors: np.ndarray, squares: np.ndarray) -> np.ndarray:
        pivots = np.einsum("ij,ij->i", self.pivots, self.pivots)
        return np.sqrt(np.maximum(squares[:, None] + pivots - 2 * vectors @ self.pivots.T, 0))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than the query, ties to the smaller id."""
        square = query @ query
        own = self._distances(query[None], np.array([square]))[0]
        apart = np.abs(self.distances[0] - own[0])
        for distances, distance in zip(self.distances[1:], own[1:]):
            np.maximum(apart, np.abs(distances - distance), out=apart)
        # Scores are whole numbers; half a unit covers rounding in the distances.
        bound = (square + self.squares - apart * apart) / 2 + 0.5
        bound[self.ids == query_id] = -np.inf
        ids, scores, step = np.empty(0, np.int64), np.empty(0), 8 * k
        while True:
            left = int(np.isfinite(bound).sum())
            if not left or len(scores) == k and bound.max() < scores[-1]:
                return ids, scores
            rows = np.argpartition(-bound, step)[:step] if step < left else np.flatnonzero(np.isfinite(bound))
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            bound[rows] = -np.inf
            if len(scores) == k:
                bound[bound < scores[-1]] = -np.inf
            step *= 8


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        size = int(max(np.diff(chunk.offsets.to_numpy()).max(initial=0) for chunk in table["vector"].chunks))
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"], size)
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asks.any() and not asks.all():
            pivots = PivotTable(ids[~asks], vectors[~asks])
            for query_id, query in zip(ids[asks], vectors[asks]):
                best, scores = pivots.search(query_id, query, k)
                found.append((np.full(len(best), query_id), best, scores))
        columns = [np.concatenate(c) if found else np.empty(0) for c in (zip(*found) if found else [()] * 3)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``queries`` selects, its ``k`` best others.

    ``score`` is the inner product of the whole-number vectors in ``vector_col``; ties go to the smaller
    id. All rows but the query's own are candidates; with fewer than ``k`` all are returned. Rows
    without id or vector take no part, of rows that repeat an id one does, and vectors shorter than
    others count as ending in zeros. Scores are exact up to 2^53.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           queries.alias("asks")).dropna().groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    rows = work.save(rows, "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    candidate_blocks, query_blocks = total // CANDIDATE_BLOCK + LEAST_BLOCKS, asking // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), block(candidate_blocks).alias("part"),
                             every(query_blocks).alias("query_part"))
    asked = rows.where("asks").select("id", "vector", "asks", every(candidate_blocks).alias("part"),
                                      block(query_blocks).alias("query_part"))
    best = (candidates.union(asked).groupBy("part", "query_part")
            .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
