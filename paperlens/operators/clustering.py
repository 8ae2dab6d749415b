"""Clustering of per-corpus document vectors: nearest-centre assignment, cost, k-means fits, the
k sweep, the choice of k and the per-document keyword lists.

Vectors are the sparse ``corpus, doc_id, size, indices, values`` rows of
``paperlens.operators.text.document_vectors``.

* Assignment and cost against a table of centres send the centres to the tasks in blocks of a bounded
  size. Every task scores its own documents against a block in numpy, with no shuffle of the
  documents, and the nearest centre of all blocks counts. A document identical to a centre is at
  distance exactly 0.
* Fits use MLlib's distributed ``KMeans``, one model per corpus and k. Before fitting, the buckets a
  corpus uses are renumbered densely; squared Euclidean distances do not change, but the dense
  centres shrink from 2^18 coordinates to the corpus's own vocabulary. Fits of different corpora
  and k run concurrently from a bounded thread pool, each one a normal distributed Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
import zlib
from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paperlens.operators.kernels import lloyd_sums, nearest_counts, nearest_rows, seeding_stats
from paperlens.operators.term_kernels import name_buckets, renumber_buckets
from paperlens.operators.text import NUM_FEATURES, by_corpus

# Largest block of dense centres (8 bytes per coordinate) shipped to every task at once.
MAX_BROADCAST_CENTRE_BYTES = 256 << 20
# Rows per partition of a corpus's cached k-means input.
ROWS_PER_FIT_TASK = 50_000
# Largest set of dense centres (all fits of a batch of corpora) a sweep ships per pass. The new centres
# come back to the driver, a row for each coordinate, so this bounds its memory, too.
MAX_SWEEP_CENTRE_BYTES = 48 << 20
# Stands for the model of a corpus whose documents are all equal: one cluster, nothing to fit.
SINGLE_CLUSTER = "single-cluster"


def vector_entries(vectors: DataFrame, key: str = "doc_id") -> DataFrame:
    """``corpus, <key>, bucket, value``: one row per stored entry."""
    return vectors.select(
        "corpus", key, F.explode(F.arrays_zip("indices", "values")).alias("e")
    ).select("corpus", key, F.col("e.indices").alias("bucket"), F.col("e.values").alias("value"))


def stand_in_centres(vectors: DataFrame, k: int = 20) -> DataFrame:
    """``corpus, cluster, indices, values``: the vectors of the k smallest doc_ids of each corpus,
    numbered 0..k-1 in doc_id order. The ``row_number() <= k`` filter runs as a group limit before
    the shuffle, so each task sends at most k rows per corpus."""
    w = Window.partitionBy("corpus").orderBy("doc_id")
    return (
        vectors.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("corpus", (F.col("_r") - 1).cast("int").alias("cluster"), "indices", "values")
    )


def nearest_centres(vectors: DataFrame, centres: DataFrame,
                    max_broadcast_bytes: int = MAX_BROADCAST_CENTRE_BYTES) -> DataFrame:
    """``corpus, doc_id, cluster, distance_sq``: every document's nearest centre of its corpus.

    Equal distances go to the smaller cluster index. Documents of corpora without centres are
    dropped. A block of centres, in dense form, has at most ``max_broadcast_bytes``, or one centre.
    """
    found = [_nearest_in_block(vectors, centres.where(block)) for block in _centre_blocks(centres, max_broadcast_bytes)]
    if not found:
        return vectors.where("false").select("corpus", "doc_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance_sq"))
    if len(found) == 1:
        return found[0]
    best = F.min(F.struct("distance_sq", "cluster"))
    return reduce(DataFrame.union, found).groupBy("corpus", "doc_id").agg(best.alias("best")).select(
        "corpus", "doc_id", "best.cluster", "best.distance_sq")


def _centre_blocks(centres: DataFrame, budget: int) -> list[Column]:
    """Conditions that divide the centres into blocks whose dense form has at most ``budget`` bytes."""
    sizes = centres.select("corpus", "cluster", F.size("indices").alias("n")).orderBy("corpus", "cluster").collect()
    blocks: list[dict[str, list[int]]] = []
    entries = used = 0
    for corpus, cluster, n in sizes:
        mine = blocks[-1].get(corpus, []) if blocks else []
        before = entries if mine else 0
        # A block has a column for every bucket that one of a corpus's centres uses.
        dense = lambda k, entries: 8 * k * min(entries, NUM_FEATURES)
        grown = used - dense(len(mine), before) + dense(len(mine) + 1, before + n)
        if not blocks or grown > budget:
            blocks.append({})
            before, grown = 0, dense(1, n)
        blocks[-1].setdefault(corpus, []).append(cluster)
        entries, used = before + n, grown
    return [reduce(or_, ((F.col("corpus") == corpus) & F.col("cluster").between(min(ids), max(ids))
                         for corpus, ids in block.items())) for block in blocks]


def _nearest_in_block(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Score each task's documents against the given centres, which the driver makes dense and broadcasts."""
    model = {}
    rows = centres.select("corpus", "cluster", "indices", "values").collect()
    for corpus in sorted({r["corpus"] for r in rows}):
        mine = sorted((r for r in rows if r["corpus"] == corpus), key=lambda r: r["cluster"])
        buckets = np.unique(np.concatenate(
            [np.asarray(r["indices"], np.int64) for r in mine] + [np.zeros(0, np.int64)]))
        cmat = np.zeros((len(mine), len(buckets)))
        for i, r in enumerate(mine):
            cmat[i, np.searchsorted(buckets, np.asarray(r["indices"], np.int64))] = r["values"]
        c2 = np.array([sum(v * v for v in r["values"]) for r in mine], dtype=np.float64)
        support = (cmat != 0).sum(axis=1)
        ids = np.array([r["cluster"] for r in mine], dtype=np.int64)
        model[corpus] = (buckets, cmat, c2, support, ids)
    shipped = vectors.sparkSession.sparkContext.broadcast(model)
    return vectors.select("corpus", "doc_id", "indices", "values").where(F.col("corpus").isin(sorted(model))).mapInPandas(
        partial(nearest_rows, model=shipped),
        "corpus string, doc_id string, cluster int, distance_sq double",
    )


def clustering_cost(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``corpus, k, wssse``: sum over all documents of the squared distance to the nearest
    centre, zero vectors included; k is the number of centres."""
    ks = centres.groupBy("corpus").agg(F.count(F.lit(1)).cast("int").alias("k"))
    cost = nearest_centres(vectors, centres).groupBy("corpus").agg(
        F.sum("distance_sq").alias("wssse")
    )
    return ks.join(cost, "corpus").select("corpus", "k", "wssse")


# ---------------------------------------------------------------- MLlib fits


def compact_vectors(vectors: DataFrame, partitions: int | None = None) -> DataFrame:
    """Renumber each corpus's used buckets densely and add an MLlib ``features`` column.

    Returns ``corpus, doc_id, dim, indices, values, features`` where ``dim`` is the corpus's
    number of used buckets (at most 2^18, so the renumbering sent to the tasks is bounded). Rows are
    sorted within partitions, and hash-partitioned by doc_id if ``partitions`` is given.
    """
    from pyspark.ml.linalg import VectorUDT

    used = vectors.select("corpus", F.explode("indices").alias("bucket")).distinct()
    model = vectors.sparkSession.sparkContext.broadcast(by_corpus(used, "bucket"))
    schema = vectors.select("corpus", "doc_id", F.lit(1).alias("dim"), "indices", "values").schema
    out = vectors.select("corpus", "doc_id", "indices", "values")
    if partitions:
        out = out.repartition(partitions, "doc_id")
    return out.mapInArrow(partial(renumber_buckets, model=model), StructType([*schema, StructField("features", VectorUDT())])
                          ).sortWithinPartitions("corpus", "doc_id")


def distinct_vector_counts(compact: DataFrame) -> dict[str, int]:
    """Number of distinct vectors per corpus (one small row per corpus reaches the driver)."""
    return {c: d for c, (_, d) in corpus_sizes(compact).items()}


def corpus_sizes(compact: DataFrame) -> dict[str, tuple[int, int]]:
    """``{corpus: (rows, distinct vectors)}`` in one aggregation (one row per corpus)."""
    rows = (
        compact.groupBy("corpus", F.xxhash64("indices", "values").alias("vector")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("corpus").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct"))
        .collect()
    )
    return {r["corpus"]: (int(r["rows"]), int(r["distinct"])) for r in rows}


def _kmeans(k: int, seed: int, max_iter: int, tol: float):
    from pyspark.ml.clustering import KMeans

    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                  predictionCol="cluster")


def fit_kmeans(compact: DataFrame, corpus: str, k: int, seed: int = 1, max_iter: int = 20,
               tol: float = 1e-4):
    """Fit MLlib k-means (Euclidean, k-means|| initialisation) on one corpus's vectors."""
    return _kmeans(k, seed, max_iter, tol).fit(
        compact.where(F.col("corpus") == corpus).select("features"))


def fit_inputs(compact: DataFrame, rows: dict[str, int], parallelism: int = 16) -> dict:
    """Per corpus: its ``features`` cached on their own, in about ``ROWS_PER_FIT_TASK`` rows per
    partition, so that the many small jobs of its fits touch only that corpus's blocks."""

    def build(corpus):
        parts = max(1, -(-rows[corpus] // ROWS_PER_FIT_TASK))
        df = persist(compact.where(F.col("corpus") == corpus).select("features")
                     .repartition(parts))
        df.count()
        return corpus, df

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(build, sorted(rows)))


def fit_many(compact: DataFrame, jobs: Iterable[tuple[str, int]], seed: int = 1,
             max_iter: int = 20, tol: float = 1e-4, parallelism: int = 16,
             rows: dict[str, int] | None = None, one_k_at_a_time: bool = False) -> dict:
    """Fit one model per ``(corpus, k)`` job, ``parallelism`` fits at a time.

    Returns ``{(corpus, k): model}``. Each fit is a distributed job over its corpus's cached rows;
    the pool only overlaps the small per-iteration jobs of different fits. With
    ``one_k_at_a_time`` each corpus fits its k values in order, one after the other, while
    different corpora still run side by side. A job with k = 1 (a corpus whose documents are all
    equal) needs no fit and maps to ``SINGLE_CLUSTER``.
    """
    jobs = list(jobs)
    single = {j: SINGLE_CLUSTER for j in jobs if j[1] < 2}
    jobs = [j for j in jobs if j[1] >= 2]
    if not jobs:
        return single
    if rows is None:
        rows = {c: n for c, (n, _) in corpus_sizes(compact).items()}
    inputs = fit_inputs(compact, {c: rows.get(c, 0) for c, _ in jobs}, parallelism)
    def fit(j):
        return j, _kmeans(j[1], seed, max_iter, tol).fit(inputs[j[0]])

    def fit_in_order(corpus):
        return [fit(j) for j in sorted(j for j in jobs if j[0] == corpus)]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            if one_k_at_a_time:
                done = [m for ms in pool.map(fit_in_order, sorted({c for c, _ in jobs}))
                        for m in ms]
            else:
                done = list(pool.map(fit, jobs))
            return {**single, **dict(done)}
    finally:
        for df in inputs.values():
            df.unpersist()


def sweep_k(compact: DataFrame, corpora: Sequence[str], ks: Iterable[int] = range(2, 21),
            seed: int = 1, max_iter: int = 20, tol: float = 1e-4, parallelism: int = 16,
            one_k_at_a_time: bool = False):
    """Fit every k for every corpus and report ``corpus, k, wssse`` rows (a Python list).

    k is capped at the corpus's number of distinct vectors; an empty corpus is skipped. The cost
    is that of the final centres; a corpus of equal documents has the one point k = 1 at
    cost 0.
    """
    sizes = corpus_sizes(compact)
    jobs = []
    for corpus in corpora:
        cap = sizes.get(corpus, (0, 0))[1]
        for k in sorted({min(k, cap) for k in ks if cap > 0}):
            if k >= 1:
                jobs.append((corpus, k))
    models = fit_many(compact, jobs, seed, max_iter, tol, parallelism,
                      rows={c: n for c, (n, _) in sizes.items()},
                      one_k_at_a_time=one_k_at_a_time)
    costs = {job: 0.0 for job, m in models.items() if m is SINGLE_CLUSTER}
    for corpus in sorted({c for c, _ in models.keys() - costs.keys()}):
        costs |= centre_costs(compact, {job: np.array(m.clusterCenters()) for job, m in models.items()
                                        if job[0] == corpus and job not in costs})
    return [(c, k, costs[c, k]) for c, k in models]


def _dense(indices, values, dim: int) -> np.ndarray:
    out = np.zeros(dim)
    out[np.asarray(indices, np.int64)] = values
    return out


def _sweep_batches(need: dict[tuple[str, int], int], budget: int) -> list[dict[str, list[int]]]:
    """Fits ``(corpus, k)`` grouped so that the centres of a group, in bytes, stay within ``budget``.

    A fit larger than that is a group of its own; one fit has at most k rows of 2^18 numbers.
    """
    out, used = [], 0
    for corpus, k in sorted(need):
        if not out or used + need[corpus, k] > budget:
            out.append({})
            used = 0
        out[-1].setdefault(corpus, []).append(k)
        used += need[corpus, k]
    return out


def _stacked(fits: dict[tuple[str, int], np.ndarray], batch: dict[str, list[int]]) -> dict:
    """Per corpus, ``k, first row, end`` of each of a batch's fits and the centres of all of them as one matrix."""
    out = {}
    for c, ks in batch.items():
        ends = np.cumsum([len(fits[c, k]) for k in ks]).tolist()
        out[c] = list(zip(ks, [0, *ends], ends)), np.vstack([fits[c, k] for k in ks])
    return out


def centre_costs(vectors: DataFrame, fits: dict[tuple[str, int], np.ndarray],
                 max_centre_bytes: int = MAX_SWEEP_CENTRE_BYTES) -> dict[tuple[str, int], float]:
    """Squared distances of all documents to the nearest centre, summed, for every fit.

    ``fits`` maps ``(corpus, k)`` to dense centres over the buckets of ``compact_vectors``. A pass over the
    documents scores as many fits as ``max_centre_bytes`` hold.
    """
    costs = {}
    for batch in _sweep_batches({job: centres.nbytes for job, centres in fits.items()}, max_centre_bytes):
        model = vectors.sparkSession.sparkContext.broadcast(_stacked(fits, batch))
        rows = (vectors.select("corpus", "doc_id", "indices", "values").where(F.col("corpus").isin(sorted(batch)))
                .mapInArrow(partial(lloyd_sums, model=model, costs_only=True), "corpus string, k int, j int, d int, s double")
                .where("d = -2").groupBy("corpus", "k").agg(F.sum("s").alias("cost")).collect())
        model.destroy()
        costs |= {(r["corpus"], r["k"]): max(r["cost"], 0.0) for r in rows}
    return costs


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Between all points and centres, without an array of their differences."""
    squares = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
    return np.maximum(squares - 2 * points @ centres.T, 0.0)


def _local_kmeans(points: np.ndarray, weights: np.ndarray, k: int, rng, max_iter: int = 30
                  ) -> np.ndarray:
    """Weighted k-means++ on a small candidate set, then weighted Lloyd steps; all candidates
    when there are at most k of them."""
    if len(points) <= k:
        return points.copy()
    chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
    d = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        p = weights * d
        if p.sum() <= 0:
            break
        nxt = int(rng.choice(len(points), p=p / p.sum()))
        chosen.append(nxt)
        d = np.minimum(d, ((points - points[nxt]) ** 2).sum(axis=1))
    centres = points[chosen].copy()
    for _ in range(max_iter):
        near = np.argmin(_squared_distances(points, centres), axis=1)
        moved = False
        for j in range(len(centres)):
            w = weights[near == j]
            if w.sum() > 0:
                new = (points[near == j] * w[:, None]).sum(axis=0) / w.sum()
                moved = moved or not np.allclose(new, centres[j])
                centres[j] = new
        if not moved:
            break
    return centres


def _seed_parallel(vecs: DataFrame, batch: dict[str, list[int]], plan: dict, dims: dict, h, seed: int,
                   init_steps: int) -> dict:
    """k-means|| seeding shared by all k of each corpus of ``batch``: a first document by a seeded
    hash, ``init_steps`` rounds that each draw about ``2 * max(k)`` documents in proportion to
    their squared distance (two passes per round), one pass weighting every candidate by the
    documents nearest to it, and for each k weighted k-means++ over the candidates on the driver.
    ``plan`` has all k of a corpus and ``batch`` those to seed now, so batches do not change the result.
    Returns ``{(corpus, k): centres}``."""
    sc = vecs.sparkSession.sparkContext
    stat_schema = "corpus string, key int, s double, indices array<int>, values array<double>"
    mine = vecs.where(F.col("corpus").isin(sorted(batch)))
    firsts = mine.groupBy("corpus").agg(F.min_by(F.struct("indices", "values"), h).alias("p"))
    cands = {r["corpus"]: [_dense(r["p"]["indices"], r["p"]["values"], dims[r["corpus"]])]
             for r in firsts.collect()}
    factor = {c: 2.0 * max(plan[c]) for c in batch}
    for step in range(init_steps):
        model = sc.broadcast({c: (np.array(cands[c]), None, factor[c]) for c in batch})
        phi = {r["corpus"]: r["s"] for r in mine.mapInArrow(
            partial(seeding_stats, model=model, salt=""), stat_schema)
            .groupBy("corpus").agg(F.sum("s").alias("s")).collect()}
        model.destroy()
        model = sc.broadcast({c: (np.array(cands[c]), phi.get(c, 0.0), factor[c]) for c in batch})
        for r in mine.mapInArrow(partial(seeding_stats, model=model, salt=f"{seed}:{step}"),
                                  stat_schema).where("key = 1").collect():
            cands[r["corpus"]].append(_dense(r["indices"], r["values"], dims[r["corpus"]]))
        model.destroy()
    cands = {c: np.unique(np.array(v), axis=0) for c, v in cands.items()}
    model = sc.broadcast(cands)
    counts = (mine.mapInArrow(partial(nearest_counts, model=model), "corpus string, j int, n long")
              .groupBy("corpus", "j").agg(F.sum("n").alias("n")).collect())
    model.destroy()
    weights = {c: np.zeros(len(v)) for c, v in cands.items()}
    for r in counts:
        weights[r["corpus"]][r["j"]] = r["n"]
    fits = {}
    for c in batch:
        for k in batch[c]:
            rng = np.random.default_rng([int(seed), k, zlib.crc32(c.encode("utf-8"))])
            fits[(c, k)] = _local_kmeans(cands[c], np.maximum(weights[c], 0.0), k, rng)
    return fits


def sweep_k_lockstep(compact: DataFrame, corpora: Sequence[str],
                     ks: Iterable[int] = range(2, 21), seed: int = 1, max_iter: int = 20,
                     tol: float = 1e-4, max_centre_bytes: int = MAX_SWEEP_CENTRE_BYTES,
                     init_steps: int = 2):
    """The k sweep with every k of every corpus fitted at once: ``corpus, k, wssse`` rows.

    Each pass over the (cached) sample serves all fits: k-means|| seeding shared by all k of a
    corpus (about six passes, see ``_seed_parallel``), then one Lloyd step per pass, in which
    every task assigns its own documents to the nearest centre of each fit in numpy and Spark sums
    the members per cluster. A sweep of k = 2..20 thus reads the sample at most about 26 times
    instead of about 19 x 25 times. Centres are dense over a corpus's renumbered
    buckets and are broadcast; fits are grouped so the centres of a pass stay within
    ``max_centre_bytes``. The grouping has no influence on the result.

    Like MLlib, a fit stops when no centre moves more than ``tol`` and an empty cluster keeps its
    centre. The reported cost is that of the final centres. k is capped at the corpus's
    number of distinct vectors; draws use a seeded hash of ``doc_id`` and a seeded generator, so
    reruns repeat.
    """
    spark = compact.sparkSession
    sc = spark.sparkContext
    sizes = corpus_sizes(compact)
    dims = {r["corpus"]: int(r["dim"]) for r in
            compact.groupBy("corpus").agg(F.max("dim").alias("dim")).collect()}
    plan = {}
    for corpus in corpora:
        cap = sizes.get(corpus, (0, 0))[1]
        chosen = sorted({min(k, cap) for k in ks if cap > 0})
        if chosen:
            plan[corpus] = chosen
    need = {(c, k): k * dims[c] * 8 for c in plan for k in plan[c]}
    out = []
    # Every pass runs numpy over all fits, so the sample is spread over at least one task per core.
    parts = max(sc.defaultParallelism, compact.rdd.getNumPartitions())
    # Sorted by corpus, cached blocks without any of a pass's corpora are skipped.
    vecs = persist(compact.select("corpus", "doc_id", "indices", "values")
                   .repartition(parts, "doc_id").sortWithinPartitions("corpus", "doc_id"))
    h = F.xxhash64(F.lit(int(seed)), F.col("doc_id"))
    sum_schema = "corpus string, k int, j int, d int, s double"
    for batch in _sweep_batches(need, max_centre_bytes):
        fits = _seed_parallel(vecs, batch, plan, dims, h, seed, init_steps)
        active = set(fits)
        for _ in range(max_iter):
            if not active:
                break
            shipped = {}
            for c, k in sorted(active):
                shipped.setdefault(c, []).append(k)
            model = sc.broadcast(_stacked(fits, shipped))
            sums = (vecs.where(F.col("corpus").isin(sorted(shipped)))
                    .mapInArrow(partial(lloyd_sums, model=model), sum_schema)
                    .groupBy("corpus", "k", "j", "d").agg(F.sum("s").alias("s")).toArrow().to_pandas())
            model.destroy()
            jj, dd, ss = (sums[col].to_numpy() for col in ("j", "d", "s"))
            for (c, k), pos in sums.groupby(["corpus", "k"]).indices.items():
                k = int(k)
                j, d, v = jj[pos], dd[pos], ss[pos]
                old = fits[(c, k)]
                counts = np.zeros(len(old))
                counts[j[d == -1]] = v[d == -1]
                at = d >= 0
                new = old.copy()
                new[counts > 0] = 0.0
                new[j[at], d[at]] = v[at] / counts[j[at]]
                fits[(c, k)] = new
                if ((new - old) ** 2).sum(axis=1).max() <= tol * tol:
                    active.discard((c, k))
        out += [(c, k, cost) for (c, k), cost in sorted(centre_costs(vecs, fits, max_centre_bytes).items())]
    vecs.unpersist()
    return out


def choose_k(curve: DataFrame, method: str = "min_cost") -> DataFrame:
    """``corpus, k``: the k with the lowest cost (smallest k on ties), or with ``method="elbow"``
    the k whose point lies farthest below the chord from the first to the last point."""
    if method == "min_cost":
        return curve.groupBy("corpus").agg(
            F.min(F.struct("wssse", "k")).getField("k").alias("k")
        )
    if method != "elbow":
        raise ValueError(f"unknown method {method}")
    w = Window.partitionBy("corpus")
    ends = curve.select(
        "corpus", "k", "wssse",
        F.min("k").over(w).alias("k0"), F.max("k").over(w).alias("k1"),
        F.min_by("wssse", "k").over(w).alias("c0"), F.max_by("wssse", "k").over(w).alias("c1"),
    )
    chord = F.when(F.col("k1") == F.col("k0"), F.col("c0")).otherwise(
        F.col("c0") + (F.col("c1") - F.col("c0")) * (F.col("k") - F.col("k0"))
        / (F.col("k1") - F.col("k0"))
    )
    below = ends.withColumn("_below", chord - F.col("wssse"))
    return below.groupBy("corpus").agg(
        F.min(F.struct((-F.col("_below")).alias("b"), "k")).getField("k").alias("k")
    )


def assign_with_models(compact: DataFrame, models: dict[str, object]) -> DataFrame:
    """``corpus, doc_id, cluster`` using each corpus's fitted model (one transform per corpus);
    every document of a ``SINGLE_CLUSTER`` corpus is in cluster 0."""
    parts = []
    for corpus, model in models.items():
        rows = compact.where(F.col("corpus") == corpus)
        if model is SINGLE_CLUSTER:
            parts.append(rows.select("corpus", "doc_id", F.lit(0).alias("cluster")))
            continue
        parts.append(model.transform(rows).select("corpus", "doc_id",
                                                  F.col("cluster").cast("int")))
    if not parts:
        return compact.select("corpus", "doc_id", F.lit(None).cast("int").alias("cluster")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_keywords(vectors: DataFrame, vocabulary: DataFrame, assignments: DataFrame
                      ) -> DataFrame:
    """``corpus, doc_id, keywords, scores, cluster``: each document's positive entries in bucket
    order named by the bucket's vocabulary term (``""`` if none), with its cluster."""
    model = vectors.sparkSession.sparkContext.broadcast(by_corpus(vocabulary, "bucket", "term"))
    named = vectors.select("corpus", "doc_id", "indices", "values").mapInArrow(
        partial(name_buckets, model=model), "corpus string, doc_id string, keywords array<string>, scores array<double>")
    return named.join(assignments, ["corpus", "doc_id"], "left").select(
        "corpus", "doc_id", "keywords", "scores", F.col("cluster").cast("int"))


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate in memory, spilling to disk; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
