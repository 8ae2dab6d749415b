"""Task-side numpy kernels against brute-force numpy on small generated corpora.

Generated corpora include empty vectors, repeated vectors, corpora with one used bucket and corpora
with fewer documents than the projection block.
"""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paperlens.operators import clustering as M
from paperlens.operators import kernels as K
from paperlens.operators import projection as PR

SCHEMA = "corpus string, doc_id string, size int, indices array<int>, values array<double>"


def _sparse_row(draw, buckets):
    used = draw(st.lists(st.sampled_from(buckets), unique=True, max_size=len(buckets)))
    vals = [draw(st.sampled_from([0.5, 1.0, 1.5, 2.0, 3.25])) for _ in used]
    order = np.argsort(used)
    return [int(used[i]) for i in order], [float(vals[i]) for i in order]


@st.composite
def corpora(draw):
    rows = []
    for c in range(draw(st.integers(1, 3))):
        buckets = draw(st.lists(st.integers(0, 40), min_size=1, max_size=6, unique=True))
        n = draw(st.integers(1, 7))
        previous = None
        for i in range(n):
            if previous is not None and draw(st.booleans()):
                idx, vals = previous
            else:
                idx, vals = _sparse_row(draw, buckets)
            rows.append((f"c{c}", f"d{i:02d}", 64, idx, vals))
            previous = (idx, vals)
    return rows


def _dense(rows, corpus):
    mine = sorted((r for r in rows if r[0] == corpus), key=lambda r: r[1])
    a = np.zeros((len(mine), 64))
    for i, r in enumerate(mine):
        a[i, r[3]] = r[4]
    return [r[1] for r in mine], a


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=corpora(), k=st.integers(1, 4))
def test_nearest_centres_match_brute_force(spark, rows, k):
    vectors = spark.createDataFrame(rows, SCHEMA)
    centres = M.stand_in_centres(vectors, k)
    got = {(r["corpus"], r["doc_id"]): (r["cluster"], r["distance_sq"])
           for r in M.nearest_centres(vectors, centres).collect()}
    for corpus in sorted({r[0] for r in rows}):
        ids, a = _dense(rows, corpus)
        c = a[: min(k, len(ids))]
        d = ((a[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        for i, doc in enumerate(ids):
            cluster, dist = got[(corpus, doc)]
            assert cluster == int(np.argmin(d[i]))
            assert dist == pytest.approx(d[i].min(), abs=1e-12)
            if np.array_equal(a[i], c[cluster]):
                assert dist == 0.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=corpora(), center=st.booleans())
def test_projection_matches_svd(spark, rows, center):
    vectors = spark.createDataFrame(rows, SCHEMA)
    # A budget of one byte puts every corpus in its own batch.
    got = {(r["corpus"], r["doc_id"]): (r["X1"], r["X2"])
           for r in PR.project_2d(vectors, center=center, block=3, max_block_bytes=1).collect()}
    for corpus in sorted({r[0] for r in rows}):
        ids, a = _dense(rows, corpus)
        x = a - a.mean(axis=0) if center else a
        _, s, vt = np.linalg.svd(x)
        if len(s) > 2 and s[1] > 1e-9 and np.isclose(s[1], s[2], rtol=1e-6):
            continue
        if len(s) > 1 and s[0] > 1e-9 and np.isclose(s[0], s[1], rtol=1e-6):
            continue
        g = np.array([got[(corpus, d)] for d in ids])
        for j in range(2):
            if j >= len(s) or s[j] <= 1e-9 * max(s[0], 1e-300):
                assert np.allclose(g[:, j], 0.0, atol=1e-9)
                continue
            v = vt[j]
            p = int(np.flatnonzero(np.isclose(np.abs(v), np.abs(v).max(), rtol=1e-9))[0])
            v = v if v[p] > 0 else -v
            assert np.allclose(g[:, j], x @ v, atol=1e-6 * max(1.0, np.abs(x).max()))


def test_projection_rank_one_gives_zero_second_axis(spark):
    rows = [("c", "a", 8, [1, 2], [1.0, 2.0]), ("c", "b", 8, [1, 2], [2.0, 4.0]),
            ("c", "e", 8, [], [])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: (r["X1"], r["X2"]) for r in PR.project_2d(vectors).collect()}
    assert got["a"][0] == pytest.approx(np.sqrt(5.0))
    assert got["b"][0] == pytest.approx(2 * np.sqrt(5.0))
    assert got["e"] == (0.0, 0.0)
    assert all(x2 == 0.0 for _, x2 in got.values())


def test_distances_need_little_memory_for_many_rows_and_centres():
    rng = np.random.default_rng(5)
    lens = rng.integers(0, 80, 10_000)
    idx, vals = rng.integers(0, 300, lens.sum()), rng.random(lens.sum())
    centres = rng.random((80, 300))
    tracemalloc.start()
    found = K._sq_distances(lens, idx, vals, centres, (centres ** 2).sum(axis=1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    ends = np.cumsum(lens)
    for row in (0, 17, 5_000, 9_999, int(np.flatnonzero(lens == 0)[0])):
        mine = slice(ends[row] - lens[row], ends[row])
        want = (vals[mine] ** 2).sum() + (centres ** 2).sum(axis=1) - 2 * centres[:, idx[mine]] @ vals[mine]
        assert np.allclose(found[row], np.maximum(want, 0))


def _batches(rows, size):
    """The dense ``rows`` of one corpus as Arrow batches of ``size`` sparse rows."""
    for first in range(0, len(rows), size):
        part = rows[first:first + size]
        yield pa.RecordBatch.from_pydict({
            "corpus": ["c"] * len(part), "doc_id": [f"d{first + i}" for i in range(len(part))],
            "indices": pa.array([np.flatnonzero(r).astype(np.int32) for r in part], pa.list_(pa.int32())),
            "values": pa.array([r[r != 0] for r in part], pa.list_(pa.float64()))})


@pytest.mark.parametrize("dense_numbers", [0, 16])
def test_a_task_sends_the_sums_of_a_fit_once(monkeypatch, dense_numbers):
    monkeypatch.setattr(K, "DENSE_NUMBERS", dense_numbers)
    rng = np.random.default_rng(3)
    rows = rng.random((300, 40)) * (rng.random((300, 40)) < 0.3)
    fits = {2: rng.random((2, 40)), 5: rng.random((5, 40))}
    model = SimpleNamespace(value={"c": ([(2, 0, 2), (5, 2, 7)], np.vstack(list(fits.values())))})
    found = pa.Table.from_batches(K.lloyd_sums(_batches(rows, 7), model)).to_pandas()
    assert not found.duplicated(["corpus", "k", "j", "d"]).any()
    for k, centres in fits.items():
        distance = ((rows[:, None] - centres) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        got = found[found["k"] == k].set_index(["j", "d"])["s"]
        for j in range(k):
            assert got[j, -1] == (near == j).sum()
            assert got[j, -2] == pytest.approx(distance[near == j, j].sum())
            sums = rows[near == j].sum(axis=0)
            assert np.allclose([got.get((j, d), 0.0) for d in range(40)], sums)


def test_a_task_sends_its_part_of_a_projection_round_once():
    rng = np.random.default_rng(4)
    rows = rng.random((300, 40)) * (rng.random((300, 40)) < 0.3)
    block = rng.random((40, 3))
    model = SimpleNamespace(value={"c": (np.arange(40), block)})
    found = pa.Table.from_batches(K.fold_block(_batches(rows, 7), model, 4)).to_pandas().sort_values("j")
    assert found["j"].tolist() == list(range(40))
    assert np.allclose(found[["z0", "z1", "z2", "z3"]], np.c_[rows.T @ (rows @ block), np.zeros(40)])
