"""Clustering and projection against brute-force numpy on small corpora."""

import os

import numpy as np
import pytest

from paperlens.operators import clustering as M
from paperlens.operators import projection as PR
from paperlens.plans import topic_jobs as TJ
from tests.conftest import data_root


def _dense(rows):
    """Per corpus: doc ids in code-point order and a dense matrix over the used buckets."""
    out = {}
    for corpus in sorted({r["corpus"] for r in rows}):
        rs = sorted((r for r in rows if r["corpus"] == corpus), key=lambda r: r["doc_id"].encode())
        buckets = sorted({b for r in rs for b in r["indices"]})
        col = {b: j for j, b in enumerate(buckets)}
        a = np.zeros((len(rs), max(1, len(buckets))))
        for i, r in enumerate(rs):
            for b, v in zip(r["indices"], r["values"]):
                a[i, col[b]] = v
        out[corpus] = ([r["doc_id"] for r in rs], a, buckets)
    return out


@pytest.fixture(scope="module")
def small_vectors(spark):
    data = os.path.join(data_root(), "sf0.001")
    vectors = TJ.Features(spark, data).vectors
    return vectors, _dense(vectors.collect())


@pytest.mark.parametrize("budget", [M.MAX_BROADCAST_CENTRE_BYTES, 40_000])
def test_nearest_centres_brute_force(small_vectors, budget):
    vectors, dense = small_vectors
    centres = M.stand_in_centres(vectors, 20)
    got = {(r["corpus"], r["doc_id"]): (r["cluster"], r["distance_sq"])
           for r in M.nearest_centres(vectors, centres, max_broadcast_bytes=budget).collect()}
    for corpus, (ids, a, _) in dense.items():
        k = min(20, len(ids))
        d = ((a[:, None, :] - a[None, :k, :]) ** 2).sum(axis=2)
        for i, doc in enumerate(ids):
            best = int(np.argmin(d[i]))
            cluster, dist = got[(corpus, doc)]
            assert cluster == best or np.isclose(d[i, cluster], d[i, best], rtol=1e-12)
            assert np.isclose(dist, d[i, best], rtol=1e-9, atol=1e-12)
        for i in range(k):
            assert got[(corpus, ids[i])][1] == 0.0 or np.isclose(d[i, i], 0.0)


def test_clustering_cost_brute_force(small_vectors):
    vectors, dense = small_vectors
    got = {r["corpus"]: (r["k"], r["wssse"])
           for r in M.clustering_cost(vectors, M.stand_in_centres(vectors, 20)).collect()}
    for corpus, (ids, a, _) in dense.items():
        k = min(20, len(ids))
        d = ((a[:, None, :] - a[None, :k, :]) ** 2).sum(axis=2)
        assert got[corpus][0] == k
        assert np.isclose(got[corpus][1], d.min(axis=1).sum(), rtol=1e-9)


def _reference_projection(a, buckets, center):
    x = a - a.mean(axis=0) if center else a
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    out = np.zeros((a.shape[0], 2))
    for j in range(min(2, len(s))):
        if s[j] <= 1e-12 * s[0]:
            continue
        v = vt[j]
        top = np.max(np.abs(v))
        first = np.flatnonzero(np.isclose(np.abs(v), top, rtol=1e-12))[0]
        v = v if v[first] > 0 else -v
        out[:, j] = x @ v
    return out, s


@pytest.mark.parametrize("center", [False, True])
def test_projection_matches_numpy_svd(small_vectors, center):
    vectors, dense = small_vectors
    got = {(r["corpus"], r["doc_id"]): (r["X1"], r["X2"])
           for r in PR.project_2d(vectors, center=center).collect()}
    for corpus, (ids, a, buckets) in dense.items():
        want, s = _reference_projection(a, buckets, center)
        if len(s) > 2 and np.isclose(s[1], s[2], rtol=1e-6):
            continue
        g = np.array([got[(corpus, d)] for d in ids])
        scale = max(1.0, np.abs(want).max())
        assert np.allclose(g, want, atol=1e-5 * scale), corpus
        if center:
            assert np.allclose(g.sum(axis=0), 0.0, atol=1e-6 * scale)


def test_nearest_centres_odd_rows(spark):
    # Empty documents, a document equal to a centre, one sharing no bucket, and an equal-distance
    # tie between two centres.
    rows = [("c", "e", 8, [], []), ("c", "same", 8, [1, 3], [2.0, 1.0]),
            ("c", "apart", 8, [6], [1.0]), ("c", "tie", 8, [0], [1.0])]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    centres = spark.createDataFrame(
        [("c", 0, [1, 3], [2.0, 1.0]), ("c", 1, [0, 2], [1.0, 1.0]), ("c", 2, [0, 5], [1.0, 1.0])],
        "corpus string, cluster int, indices array<int>, values array<double>")
    for budget in (M.MAX_BROADCAST_CENTRE_BYTES, 100):
        got = {r["doc_id"]: (r["cluster"], r["distance_sq"])
               for r in M.nearest_centres(vectors, centres, max_broadcast_bytes=budget).collect()}
        assert got["same"] == (0, 0.0)
        assert got["e"][0] == 1 and got["e"][1] == pytest.approx(2.0)
        assert got["tie"] == (1, 1.0)
        assert got["apart"][0] == 1 and got["apart"][1] == pytest.approx(3.0)


def test_projection_separated_points(spark):
    rows = [("c", "a", 4, [0], [0.0]), ("c", "b", 4, [1], [2.0]), ("c", "d", 4, [0], [10.0]),
            ("c", "e", 4, [0, 1], [10.0, 2.0])]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    got = {r["doc_id"]: (r["X1"], r["X2"]) for r in PR.project_2d(vectors, center=True).collect()}
    for x1, x2 in got.values():
        assert np.isclose(abs(x1), 5.0) and np.isclose(abs(x2), 1.0)


def test_choose_k_min_cost_and_elbow(spark):
    curve = spark.createDataFrame(
        [("p", 1, 104.0), ("p", 2, 4.0), ("p", 3, 2.0), ("p", 4, 0.0), ("q", 2, 5.0), ("q", 3, 5.0)],
        "corpus string, k int, wssse double")
    mins = {r["corpus"]: r["k"] for r in M.choose_k(curve).collect()}
    assert mins == {"p": 4, "q": 2}
    elbow = {r["corpus"]: r["k"] for r in M.choose_k(curve, "elbow").collect()}
    assert elbow["p"] == 2


def test_kmeans_recovers_separated_groups(spark):
    rows = []
    for i in range(6):
        rows.append(("c", f"a{i}", 8, [0, 1], [10.0 + 0.01 * i, 1.0]))
        rows.append(("c", f"b{i}", 8, [5, 6], [1.0, 10.0 + 0.01 * i]))
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    compact = M.compact_vectors(vectors)
    model = M.fit_kmeans(compact, "c", 2)
    assigned = {r["doc_id"]: r["cluster"]
                for r in M.assign_with_models(compact, {"c": model}).collect()}
    assert len({assigned[f"a{i}"] for i in range(6)}) == 1
    assert len({assigned[f"b{i}"] for i in range(6)}) == 1
    assert assigned["a0"] != assigned["b0"]


def test_corpus_of_equal_documents_is_one_cluster(spark):
    rows = [("s", f"s{i}", 8, [2], [1.5]) for i in range(3)]
    rows += [("t", f"a{i}", 8, [0], [10.0 + i]) for i in range(3)]
    rows += [("t", f"b{i}", 8, [5], [10.0 + i]) for i in range(3)]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    compact = M.compact_vectors(vectors)
    curve = {(c, k): w for c, k, w in M.sweep_k(compact, ["s", "t"], ks=range(2, 4))}
    assert curve[("s", 1)] == 0.0 and not any(c == "s" and k > 1 for c, k in curve)
    assert {k for c, k in curve if c == "t"} == {2, 3}
    models = {c: m for (c, _), m in M.fit_many(compact, [("s", 1), ("t", 2)]).items()}
    assigned = {r["doc_id"]: r["cluster"] for r in M.assign_with_models(compact, models).collect()}
    assert all(assigned[f"s{i}"] == 0 for i in range(3))
    assert len({assigned[f"a{i}"] for i in range(3)} | {assigned[f"b{i}"] for i in range(3)}) == 2


def test_sequential_sweep_fits_every_k_in_order(spark):
    rows = [("t", f"a{i}", 8, [0], [10.0 + i]) for i in range(4)]
    rows += [("t", f"b{i}", 8, [5], [10.0 + i]) for i in range(4)]
    rows += [("u", f"c{i}", 8, [1, 2], [1.0, float(i)]) for i in range(5)]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    compact = M.compact_vectors(vectors)
    both = [M.sweep_k(compact, ["t", "u"], ks=range(2, 5), max_iter=10, one_k_at_a_time=flag)
            for flag in (False, True)]
    assert sorted((c, k) for c, k, _ in both[0]) == sorted((c, k) for c, k, _ in both[1])
    assert sorted((c, k) for c, k, _ in both[1]) == [("t", 2), ("t", 3), ("t", 4),
                                                      ("u", 2), ("u", 3), ("u", 4)]
    assert all(w >= 0 for _, _, w in both[1])


def test_projection_with_clusters_has_one_point_per_document(spark):
    data = os.path.join(data_root(), "sf0.001")
    got = TJ.projection_with_clusters(spark, data).collect()
    docs = TJ.Features(spark, data).docs.select("corpus", "doc_id").collect()
    assert sorted((r["corpus"], r["doc_id"]) for r in got) == sorted(
        (r["corpus"], r["doc_id"]) for r in docs)
    assert all(r["cluster"] is not None and r["cluster"] >= 0 for r in got)
    assert all(r["X1"] is not None and r["X2"] is not None for r in got)


def test_topic_trends_share_out_every_year(spark):
    rows = TJ.topic_trends(spark, os.path.join(data_root(), "sf0.001")).collect()
    shares = {}
    for r in rows:
        shares[r.corpus, r.year] = shares.get((r.corpus, r.year), 0) + r.share
        assert r.papers > 0 and len(r.keywords) <= 10
    assert shares and all(total == pytest.approx(1) for total in shares.values())


@pytest.mark.parametrize("budget", [M.MAX_SWEEP_CENTRE_BYTES, 0])
def test_lockstep_sweep_costs(spark, budget):
    # Two tight groups in corpus t, five distinct points in u, three equal documents in s.
    rows = [("t", f"a{i}", 8, [0], [10.0 + 0.1 * i]) for i in range(4)]
    rows += [("t", f"b{i}", 8, [5], [10.0 + 0.1 * i]) for i in range(4)]
    rows += [("u", f"c{i}", 8, [1, 2], [1.0, float(i)]) for i in range(5)]
    rows += [("s", f"s{i}", 8, [3], [2.0]) for i in range(3)]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    compact = M.compact_vectors(vectors)
    got = {(c, k): w for c, k, w in M.sweep_k_lockstep(compact, ["s", "t", "u"], ks=range(2, 9),
                                                         max_centre_bytes=budget)}
    assert sorted(got) == [("s", 1)] + [("t", k) for k in range(2, 9)] + [
        ("u", k) for k in range(2, 6)]
    assert got[("s", 1)] == 0.0
    spread = 2 * sum((0.1 * i - 0.15) ** 2 for i in range(4))
    assert got[("t", 2)] == pytest.approx(spread)
    assert got[("t", 8)] == pytest.approx(0.0, abs=1e-12)
    assert got[("u", 5)] == pytest.approx(0.0, abs=1e-12)
    assert all(w >= 0 for w in got.values())


def test_sweep_costs_are_those_of_the_final_centres_in_any_batches(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 6)).round(3)
    rows = [(c, f"{c}{i}", 6, list(range(6)), [float(x) for x in p]) for c in "tu" for i, p in enumerate(points)]
    vectors = spark.createDataFrame(
        rows, "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    compact = M.compact_vectors(vectors)
    centres = points[:4] + 0.1
    nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
    assert M.centre_costs(compact, {("t", 4): centres}) == {("t", 4): pytest.approx(nearest)}
    curves = [{(c, k): w for c, k, w in M.sweep_k_lockstep(compact, ["t", "u"], ks=range(2, 6), max_iter=n,
                                                             max_centre_bytes=size)}
              for n in (1, 3) for size in (M.MAX_SWEEP_CENTRE_BYTES, 200)]
    assert curves[0] == pytest.approx(curves[1]) and curves[2] == pytest.approx(curves[3])
    assert all(curves[2][job] <= curves[0][job] + 1e-9 for job in curves[0])
