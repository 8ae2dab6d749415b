"""Streaming jobs: final results equal the batch jobs, also across a stop and restart."""

import os
import tempfile

import pytest

from paperlens.operators import counts as C
from paperlens.operators.papers import filter_archive
from paperlens.sources.schema import PAPER_SCHEMA
from paperlens.sources.tables import read_papers
from paperlens.streaming import jobs as S
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def arriving(spark):
    """The sf0.001 snapshot split into five Parquet files that arrive one per trigger."""
    folder = tempfile.mkdtemp(prefix="paperlens-arrivals-")
    papers = read_papers(spark, os.path.join(data_root(), "sf0.001"))
    papers.repartition(5).write.mode("overwrite").parquet(folder)
    return folder, papers


def _run_in_two_sessions(spark, start):
    """Run a query two files at a time, stop it, then resume from the checkpoint to the end."""
    q = start(2, False)
    q.processAllAvailable()
    q.stop()
    q = start(None, True)
    q.awaitTermination()


@pytest.mark.parametrize("keys,names,batch", [
    (S.year_keys, ["year"], C.papers_per_year),
    (S.main_category_keys, ["main_category"],
     lambda p: C.main_category_counts(p)),
    (S.author_keys, ["author"], C.papers_per_author),
])
def test_counts_survive_restart(spark, arriving, keys, names, batch):
    source, papers = arriving
    root = tempfile.mkdtemp(prefix="paperlens-stream-")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def start(max_files, available_now):
        stream = S.paper_stream(spark, source, max_files)
        return S.start_counts(stream, keys, out, ck, available_now=available_now,
                              processing_time=None if available_now else "0 seconds", full_every=2)

    _run_in_two_sessions(spark, start)
    assert os.path.exists(os.path.join(out, "totals", "batch=1", "_SUCCESS"))
    got = S.read_current_counts(spark, out, names)
    assert spark_rows(got) == spark_rows(batch(papers))


def test_export_is_exactly_once_across_restart(spark, arriving):
    source, papers = arriving
    root = tempfile.mkdtemp(prefix="paperlens-stream-")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def start(max_files, available_now):
        stream = S.paper_stream(spark, source, max_files)
        return S.start_archive_export(stream, out, ck, available_now=available_now)

    q = start(2, True)
    q.awaitTermination()
    q = start(None, True)
    q.awaitTermination()
    got = spark.read.schema(PAPER_SCHEMA).json(out)
    assert spark_rows(got) == spark_rows(filter_archive(papers))


def test_author_counts_with_rocksdb_state_survive_restart(spark, arriving):
    from paperlens.session import DEFAULT_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    source, papers = arriving
    root = tempfile.mkdtemp(prefix="paperlens-stream-")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    previous = spark.conf.get(key, None)
    spark.conf.set(key, DEFAULT_CONF[key])
    try:
        def start(max_files, available_now):
            stream = S.paper_stream(spark, source, max_files)
            return S.start_counts(stream, S.author_keys, out, ck, available_now=available_now,
                                  processing_time=None if available_now else "0 seconds")

        _run_in_two_sessions(spark, start)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    got = S.read_current_counts(spark, out, ["author"])
    assert spark_rows(got) == spark_rows(C.papers_per_author(papers))
    # RocksDB keeps its state snapshots as zip files in the checkpoint.
    assert any(f.endswith(".zip") for _, _, files in os.walk(os.path.join(ck, "state"))
               for f in files)


def test_whole_tables_replace_earlier_changes(spark):
    out = tempfile.mkdtemp(prefix="paperlens-stream-")

    def write(kind, batch, rows):
        path = os.path.join(out, kind, f"batch={batch}")
        spark.createDataFrame(rows, "year string, count long").write.parquet(path)

    write("changes", 0, [("2001", 1), ("2002", 1)])
    write("changes", 1, [("2001", 4)])
    write("totals", 1, [("2001", 4), ("2002", 7)])
    write("changes", 2, [("2003", 2), ("2001", 5)])
    assert spark_rows(S.read_current_counts(spark, out, ["year"])) == [("2001", 5), ("2002", 7), ("2003", 2)]
    assert spark_rows(S.read_current_counts(spark, out, ["year"], before=1)) == [("2001", 5), ("2002", 1), ("2003", 2)]
