"""Top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from paperlens.llm.vector_search import quantize, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, every, k):
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def search(spark, rows, every, k):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    vectors = table.withColumn("embedding", quantize(F.col("embedding")))
    return set(map(tuple, top_k(vectors, F.col("vec_id") % every == 0, k).collect()))


def test_results_equal_all_inner_products(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 16))
    vectors = centres[rng.integers(0, 9, 900)] + 0.2 * rng.normal(size=(900, 16))
    vectors[100:400] = vectors[100]
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vectors.round(2))]
    rows += [(2000, None), (2001, [None] * 16), (2020, [float("nan")] * 16), (2040, [float("inf")] * 16)]
    assert search(spark, rows, 20, 20) == expected(rows, 20, 20)


def test_fewer_rows_than_k(spark):
    rows = [(0, [0.5, -0.25]), (1, [1.0, 1.0]), (2, [0.5, 0.5])]
    assert search(spark, rows, 2, 20) == expected(rows, 2, 20)
    assert search(spark, rows[:1], 2, 20) == set()
    assert search(spark, [], 2, 20) == set()
