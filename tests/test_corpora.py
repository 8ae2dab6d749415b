"""Reading per-corpus export folders and files, deduplicating documents, and SQL views.

All records below are made up for the tests.
"""

import json
import os

from pyspark.sql import functions as F

from paperlens.operators import counts as C
from paperlens.operators import papers as P
from paperlens.plans import bibliometrics as B
from paperlens.plans import topic_jobs as TJ
from paperlens.session import save_by
from paperlens.sources.sinks import export_by_category
from paperlens.sources.tables import read_corpora, read_papers_json, register_views
from tests.conftest import data_root

RECORDS = [
    {"id": "a1", "categories": "cs.DB cs.LG", "abstract": "Old text", "update_date": "2020-01-01"},
    {"id": "a1", "categories": "cs.DB cs.LG", "abstract": "New text", "update_date": "2021-05-01"},
    {"id": "a2", "categories": "cs.DB", "abstract": None, "update_date": "2019-03-03"},
    {"id": "a3", "categories": "physics.optics", "abstract": "Light", "update_date": "2018-01-01"},
]


def _write_lines(path, records):
    with open(path, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def test_export_folders_read_back_as_corpora(spark, scratch_dir):
    src = os.path.join(scratch_dir, "records.jsonl")
    _write_lines(src, RECORDS)
    papers = read_papers_json(spark, src)
    tagged = P.filter_archive(papers).withColumn(
        "category", F.explode(F.array_distinct(F.filter(
            F.split("categories", " "), lambda t: t.startswith("cs.")))))
    out = os.path.join(scratch_dir, "export")
    export_by_category(tagged, out)
    records = read_corpora(spark, out)
    assert sorted((r["corpus"], r["id"]) for r in records.select("corpus", "id").collect()) == [
        ("cs.DB", "a1"), ("cs.DB", "a1"), ("cs.DB", "a2"), ("cs.LG", "a1"), ("cs.LG", "a1")]
    docs = {(r["corpus"], r["doc_id"]): r["abstract"]
            for r in P.corpus_documents(records).collect()}
    assert docs == {("cs.DB", "a1"): "New text", ("cs.DB", "a2"): "", ("cs.LG", "a1"): "New text"}
    plan = records.where(F.col("corpus") == "cs.LG")._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(category" in plan.toString()


def test_flat_files_are_named_corpora(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "corpora")
    os.makedirs(folder)
    _write_lines(os.path.join(folder, "cs.PF.json"), RECORDS[:2])
    _write_lines(os.path.join(folder, "cs.DB.json"), RECORDS[2:3])
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a corpus\n")
    docs = {(r["corpus"], r["doc_id"]): r["abstract"]
            for r in P.corpus_documents(read_corpora(spark, folder, layout="files")).collect()}
    assert docs == {("cs.PF", "a1"): "New text", ("cs.DB", "a2"): ""}


def test_sql_views_match_dataframe_counts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "records.jsonl")
    _write_lines(src, RECORDS)
    papers = read_papers_json(spark, src)
    names = register_views(papers, prefix="t_")
    assert names == ["t_papers", "t_paper_tags", "t_paper_authors"]
    by_sql = spark.sql(
        "SELECT substring_index(category, '.', 1) AS main_category, count(*) AS count "
        "FROM t_paper_tags GROUP BY 1")
    assert sorted(by_sql.collect()) == sorted(C.main_category_counts(papers).collect())
    assert spark.sql("SELECT count(*) FROM t_papers").first()[0] == len(RECORDS)


def test_topic_discovery_reads_an_export(spark, scratch_dir):
    data = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "cs")
    B.cs_subcategory_export(spark, data, out=out)
    result = TJ.topic_discovery_from_corpora(spark, out, data)
    docs = P.corpus_documents(read_corpora(spark, out))
    got = result.select("corpus", "doc_id", "cluster", "X1", "X2").collect()
    assert sorted((r["corpus"], r["doc_id"]) for r in got) == sorted(
        (r["corpus"], r["doc_id"]) for r in docs.collect())
    assert all(r["cluster"] is not None and r["X1"] is not None for r in got)


def test_a_filter_on_corpus_reads_its_folder_only(spark):
    rows = spark.createDataFrame([("cs.AI", "a", 1), ("cs.DB", "b", 2)], "corpus string, doc_id string, n int")
    saved = save_by(rows, "corpus", "doc_id")
    one = saved.where("corpus = 'cs.DB'")
    assert saved.columns == rows.columns and [tuple(r) for r in one.collect()] == [("cs.DB", "b", 2)]
    assert "PartitionFilters: [isnotnull(corpus" in one._jdf.queryExecution().executedPlan().toString()
