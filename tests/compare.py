"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["paper_meta", "prediction_lines", "category_labels", "lemma_forms", "stop_words"]


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "item"):
        return canon(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def spark_rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=lambda r: repr(r))


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    return sorted((canon(tuple(r)) for r in rows), key=lambda r: repr(r))


def assert_same(df, data_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark={g} duckdb={w}"
