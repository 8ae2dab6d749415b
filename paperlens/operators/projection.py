"""Rank-2 projection of each corpus's sparse document vectors (uncentred SVD or centred PCA).

The top right singular vectors of each corpus's matrix ``A`` (documents x used buckets) come from
block Lanczos iteration on ``A^T A`` with full reorthogonalisation and thick restarts, all corpora
of a batch at once:

* A round is one distributed pass over the vectors. Every task multiplies its own documents by the
  current block and folds them back, ``Z_p = A_p^T (A_p V)``, with numpy over Arrow batches
  (``mapInArrow``); Spark sums the partial ``Z_p`` per ``(corpus, bucket)`` with a map-side partial
  aggregation and one shuffle. No task ever holds more than its own documents.
* Blocks are indexed by the buckets a corpus uses, so they have at most 2^18 rows per corpus however
  many documents there are. The driver keeps the blocks multiplied so far and their products (at
  most ``max_basis`` columns each, like the Krylov basis MLlib's ARPACK-based SVD keeps) and ships
  only the newest block to the tasks as a broadcast variable. Corpora are processed in batches
  whose bases together stay under ``max_block_bytes``.
* Centring is implicit: with ``mu`` the corpus's mean vector over its ``m`` documents (zero vectors
  included), ``C^T C V = A^T A V - m mu (mu^T V)``, so the sparse entries stay sparse.
* Each round the driver takes the Ritz pairs of the whole basis and stops a corpus once the
  residuals of its two leading Ritz vectors fall below ``tol`` times the largest Ritz value;
  otherwise the newest product, orthogonalised against the basis, is the next block. When the
  basis is full it is cut back to its leading ``block`` Ritz vectors.

Each direction is signed so its entry of largest magnitude is positive (ties: smaller bucket).
Directions beyond the matrix's rank give 0. A last map-only pass computes ``X1, X2`` per document.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.operators.clustering import persist, vector_entries
from paperlens.operators.kernels import fold_block, project_rows
from paperlens.session import save_by

BLOCK = 16
MAX_BASIS = 64
MAX_ROUNDS = 300
TOL = 1e-10
MAX_BLOCK_BYTES = 256 << 20
RANK_EPS = 1e-12
TIE_RTOL = 1e-9


def _batches(sizes: dict[str, int], width: int, budget: int) -> list[list[str]]:
    """Group corpora so the blocks of a group (rows x width doubles) fit in ``budget`` bytes."""
    out, cur, used = [], [], 0
    for corpus in sorted(sizes):
        need = max(1, sizes[corpus]) * width * 8
        if cur and used + need > budget:
            out.append(cur)
            cur, used = [], 0
        cur.append(corpus)
        used += need
    if cur:
        out.append(cur)
    return out


def _orthogonal_part(z: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Orthonormal basis of the part of ``z``'s columns orthogonal to ``q`` (orthonormal
    columns); directions below a relative 1e-10 of the largest are dropped."""
    for _ in range(2):
        if q.shape[1]:
            z = z - q @ (q.T @ z)
    if z.shape[1] == 0:
        return z
    u, sv, _ = np.linalg.svd(z, full_matrices=False)
    if len(sv) == 0 or sv[0] <= 0:
        return z[:, :0]
    return u[:, sv > 1e-10 * sv[0]]


def _ritz(v: np.ndarray, z: np.ndarray):
    """Ritz values (descending) and vectors of the block ``v`` given ``z = M v``."""
    h = v.T @ z
    vals, vecs = np.linalg.eigh((h + h.T) / 2.0)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def _directions(v: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The two leading Ritz vectors, signed, with directions beyond the rank set to zero."""
    vals, vecs = _ritz(v, z)
    d = np.zeros((v.shape[0], 2))
    top = vals[0] if len(vals) and vals[0] > 0 else 0.0
    for j in range(min(2, len(vals))):
        if top > 0 and vals[j] > RANK_EPS * top:
            col = v @ vecs[:, j]
            # Magnitudes equal up to rounding are a tie, won by the smaller bucket.
            mag = np.abs(col)
            p = int(np.flatnonzero(mag >= mag.max() * (1.0 - TIE_RTOL))[0])
            d[:, j] = col if col[p] > 0 else -col
    return d


def project_2d(vectors: DataFrame, center: bool = False, block: int = BLOCK,
               max_rounds: int = MAX_ROUNDS, tol: float = TOL,
               max_block_bytes: int = MAX_BLOCK_BYTES, max_basis: int = MAX_BASIS) -> DataFrame:
    """``corpus, doc_id, X1, X2`` for every document of ``vectors`` (zero vectors included).

    Each batch of corpora reads its own vectors once and caches them for its rounds, so pass a written
    table, best one with a folder per corpus (``paperlens.session.save_by``).
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    vecs = vectors.select("corpus", "doc_id", "indices", "values")
    # Per corpus and used bucket: the column sum (for the mean); per corpus: document count.
    col_sums = save_by(
        vector_entries(vecs).where(F.col("value") != 0)
        .groupBy("corpus", "bucket").agg(F.sum("value").alias("s")), "corpus")
    m = {r["corpus"]: r["m"] for r in vecs.groupBy("corpus").agg(F.count(F.lit(1)).alias("m"))
         .collect()}
    sizes = {c: 0 for c in m}
    sizes.update({r["corpus"]: r["n"] for r in col_sums.groupBy("corpus")
                  .agg(F.count(F.lit(1)).alias("n")).collect()})

    fold_schema = "corpus string, j int, " + ", ".join(f"z{i} double" for i in range(block))
    projected = vecs.where("false").select("corpus", "doc_id", F.lit(0.0).alias("X1"), F.lit(0.0).alias("X2"))
    for batch in _batches(sizes, 2 * max(max_basis, block), max_block_bytes):
        stats = col_sums.where(F.col("corpus").isin(batch)).toArrow().to_pandas()
        state = {}
        for corpus in batch:
            rows = stats[stats["corpus"] == corpus].sort_values("bucket")
            buckets = rows["bucket"].to_numpy(np.int64)
            n = len(buckets)
            if n == 0:
                continue
            mu = rows["s"].to_numpy(np.float64) / m[corpus] if center else None
            rng = np.random.default_rng(zlib.crc32(corpus.encode("utf-8")))
            v = np.linalg.qr(rng.standard_normal((n, min(block, n))))[0]
            state[corpus] = {"buckets": buckets, "mu": mu, "v": v,
                             "q": np.zeros((n, 0)), "w": np.zeros((n, 0))}
        active = sorted(state)
        batch_vecs = vecs.where(F.col("corpus").isin(active))
        if batch_vecs.rdd.getNumPartitions() < sc.defaultParallelism:
            batch_vecs = batch_vecs.repartition(sc.defaultParallelism)
        batch_vecs = persist(batch_vecs)
        for _ in range(max_rounds):
            if not active:
                break
            model = sc.broadcast({c: (state[c]["buckets"], state[c]["v"]) for c in active})
            part = batch_vecs.where(F.col("corpus").isin(active)).mapInArrow(
                partial(fold_block, model=model, width=block), fold_schema)
            total = part.groupBy("corpus", "j").agg(
                *[F.sum(f"z{i}").alias(f"z{i}") for i in range(block)]).toArrow().to_pandas()
            model.destroy()
            still = []
            for corpus in active:
                s = state[corpus]
                v = s["v"]
                rows = total[total["corpus"] == corpus]
                z = np.zeros_like(v)
                z[rows["j"].to_numpy(np.int64)] = rows[[f"z{i}" for i in range(v.shape[1])]].to_numpy()
                if s["mu"] is not None:
                    z -= m[corpus] * np.outer(s["mu"], s["mu"] @ v)
                s["q"] = np.hstack([s["q"], v])
                s["w"] = np.hstack([s["w"], z])
                vals, vecs_ = _ritz(s["q"], s["w"])
                top = vals[0]
                lead = vecs_[:, : min(2, len(vals))]
                resid = np.linalg.norm(
                    s["w"] @ lead - (s["q"] @ lead) * vals[: lead.shape[1]], axis=0)
                if top <= 0 or np.all(resid <= tol * top):
                    continue
                nxt = _orthogonal_part(z, s["q"])
                if nxt.shape[1] == 0:
                    continue
                if s["q"].shape[1] + nxt.shape[1] > max_basis:
                    keep = vecs_[:, :block]
                    s["q"], s["w"] = s["q"] @ keep, s["w"] @ keep
                    nxt = _orthogonal_part(nxt, s["q"])
                    if nxt.shape[1] == 0:
                        continue
                s["v"] = nxt
                still.append(corpus)
            active = still
        batch_vecs.unpersist()
        if active:
            raise RuntimeError(f"the projection of {', '.join(active)} did not converge in {max_rounds} rounds")
        final = {}
        for corpus, s in state.items():
            d = _directions(s["q"], s["w"])
            offset = s["mu"] @ d if s["mu"] is not None else np.zeros(2)
            final[corpus] = (s["buckets"], d, offset)
        # Each batch is projected with its own directions, so none are shipped for all corpora together.
        projected = projected.union(vecs.where(F.col("corpus").isin(batch)).mapInPandas(
            partial(project_rows, model=sc.broadcast(final)), "corpus string, doc_id string, X1 double, X2 double"))
    return projected
