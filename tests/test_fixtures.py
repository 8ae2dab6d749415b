"""Hand-sized inputs with known answers, plus write/read round trips.

All records, lines and names below are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from paperlens.operators import counts as C
from paperlens.operators import papers as P
from paperlens.operators import text as X
from paperlens.sources.sinks import  write_predictions
from paperlens.sources.tables import read_papers_json

PAPERS = [
    {"id": "p1", "categories": "cs.LG cs.AI stat.ML",
     "versions": [{"version": "v1", "created": "Mon, 2 Apr 2007 19:18:42 GMT"},
                  {"version": "v2", "created": "Tue, 1 Jan 2008 08:00:00 GMT"}],
     "authors_parsed": [["Roe", "A.", ""], ["Doe", "Kim", ""]], "abstract": "Graph  data"},
    {"id": "p2", "categories": "math.CO cs.DM",
     "versions": [{"version": "v1", "created": "Wed, 1 Jan 2014 08:00:00 GMT"}],
     "authors_parsed": [["Doe", "Kim", ""], ["Doe", "Kim", "Jr"]]},
    {"id": "p3", "categories": "math-ph math.MP",
     "versions": [{"version": "v1", "created": "Thu, 2 Jan 2014 08:00:00 GMT"}],
     "authors_parsed": [["Big Group", "", ""]]},
    {"id": "p4", "categories": "physics.optics",
     "versions": [{"version": "v1", "created": "Mon, 1 Jan 2024 08:00:00 GMT"}],
     "authors_parsed": []},
    {"id": "p5", "categories": "cs.LG",
     "versions": [{"version": "v1", "created": "Tue, 31 Dec 2024 23:59:59 GMT"}],
     "authors_parsed": [["Roe", "A.", ""]]},
    {"id": "p6", "categories": "cs.AI", "versions": [], "authors_parsed": [["Solo"]]},
    {"id": "p7", "categories": None, "versions": [{"version": "v1", "created": "2025-01-01"}],
     "authors_parsed": None},
]


@pytest.fixture()
def papers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "papers.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for p in PAPERS:
            f.write(json.dumps(p) + "\n")
    return read_papers_json(spark, path)


def _as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_archive_filter_skips_look_alike_tags(papers):
    assert sorted(r["id"] for r in P.filter_archive(papers).collect()) == ["p1", "p2", "p5", "p6"]


def test_year_counts_keep_null_group(papers):
    assert _as_dict(C.papers_per_year(papers), "year") == {"2007": 1, "2014": 2, "2024": 2, None: 2}


def test_author_names_keep_trailing_space_and_merge_suffixes(papers):
    assert _as_dict(C.papers_per_author(papers), "author") == {
        "Doe Kim": 3, "Roe A.": 2, "Big Group ": 1, None: 1}


def test_main_categories_count_tags(papers):
    assert _as_dict(C.main_category_counts(papers), "main_category") == {
        "cs": 5, "math": 2, "math-ph": 1, "physics": 1, "stat": 1}


def test_prefix_order_decides_claims(papers):
    got = C.prefix_category_year_counts(papers, ["math", "math-ph", "cs"]).where("year = '2014'")
    assert {(r["main_category"], r["count"]) for r in got.collect()} == {("math", 3), ("cs", 1)}


def test_subcategory_counts_count_records(papers):
    assert _as_dict(C.subcategory_counts(papers), "category") == {"cs.AI": 2, "cs.DM": 1, "cs.LG": 2}


def test_corpus_abstracts_take_latest_record(spark):
    rows = [("a", "2020-01-01", "old", "cs.DB"), ("a", "2021-01-01", "new", "cs.DB cs.DB cs.AI"),
            ("b", None, None, "cs.DB"), ("c", "2021-01-01", "x", "math.CO"),
            ("d", "2019-01-01", "gone", "cs.DB"), ("d", "2020-01-01", "moved", "math.CO")]
    df = spark.createDataFrame(rows, "id string, update_date string, abstract string, categories string")
    got = {(r["corpus"], r["doc_id"]): r["abstract"] for r in P.corpus_abstracts(df).collect()}
    assert got == {("cs.DB", "a"): "new", ("cs.AI", "a"): "new", ("cs.DB", "b"): ""}


def test_sample_is_repeatable_and_corpus_independent(spark):
    docs = spark.range(4000).select(F.lit("c").alias("corpus"), F.col("id").cast("string").alias("doc_id"))
    docs2 = docs.withColumn("corpus", F.lit("d"))
    a = {r["doc_id"] for r in P.sample_documents(docs).collect()}
    b = {r["doc_id"] for r in P.sample_documents(docs2.repartition(7)).collect()}
    assert a == b
    assert abs(len(a) - 2000) <= 2 * 4000 ** 0.5 + 1


def test_pruning_budget_and_ties(spark):
    # Four documents; IDF is ln(5/2) for df 1, ln(5/3) for df 2 and 0 for a term in every document.
    rows = [("c", "1", "data graph graph node edge"), ("c", "2", "data graph node"),
            ("c", "3", "data query index index"), ("c", "4", "data query")]
    docs = spark.createDataFrame(rows, "corpus string, doc_id string, abstract string")
    lemmas = spark.createDataFrame([], "form string, lemma string")
    stops = spark.createDataFrame([], "word string")
    tf = X.term_frequencies(docs, lemmas, stops)
    w = X.tfidf(tf, X.inverse_document_frequency(tf, docs))
    got = {(r["doc_id"], r["term"]): round(r["score"], 6) for r in X.pruned_weights(w).collect()}
    assert got == {("1", "graph"): 1.021651, ("1", "edge"): 0.916291, ("2", "graph"): 0.510826,
                   ("3", "index"): 1.832581}
    vec = {r["doc_id"]: r for r in X.document_vectors(docs, X.hashed_term_frequencies(tf)).collect()}
    assert vec["4"]["indices"] == [] and vec["4"]["size"] == 262144
    assert vec["1"]["indices"] == sorted(vec["1"]["indices"])


def test_tokens_keep_punctuation_and_numbers(spark):
    docs = spark.createDataFrame([("c", "1", "k-means, 3d\nÉté")], "corpus string, doc_id string, abstract string")
    assert [r["token"] for r in X.abstract_tokens(docs).orderBy("pos").collect()] == [
        "k", "-", "means", ",", "3d", "Été"]


PREDICTION_LINES = [
    '{"keywords":["graph","node","3d",","],"scores":[2.0,1.0,0.5,0.1],"cluster":0}',
    '{"keywords":["graph","café"],"scores":[1.0,3.0],"cluster":0}',
    '{"keywords":["query"],"scores":[1.5],"cluster":1}',
    '{"keywords":["x-ray"],"scores":[1.0],"cluster":2}',
    '{"keywords":["query"],"scores":[0.5],"cluster":3}',
    '  {"cluster":1}  ',
    '{not json',
    '[1, 2, 3]',
    '',
]


@pytest.fixture()
def result_folder(scratch_dir):
    run = os.path.join(scratch_dir, "results", "run-001")
    os.makedirs(run)
    with open(os.path.join(run, "cs.PF.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(PREDICTION_LINES) + "\n")
    with open(os.path.join(scratch_dir, "results", "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a result file\n")
    return os.path.join(scratch_dir, "results")


@pytest.mark.parametrize("one_file", [False, True])
def test_prediction_writer_keeps_every_record(spark, scratch_dir, one_file):
    rows = [("cs.DB", ["graph", "query"], [2.0, 1.0], 0), ("cs.DB", [], [], 1),
            ("cs.PF", ["node"], [0.5], 0), ("cs.DB", ["graph"], [3.0], 0)]
    preds = spark.createDataFrame(
        rows, "corpus string, keywords array<string>, scores array<double>, cluster int")
    out = os.path.join(scratch_dir, f"predictions-{one_file}")
    write_predictions(preds, out, one_file_per_corpus=one_file)
    schema = "keywords array<string>, scores array<double>, cluster int"
    db_dir = os.path.join(out, "corpus=cs.DB")
    db = spark.read.schema(schema).json(db_dir)
    assert sorted((r["cluster"], tuple(r["keywords"])) for r in db.collect()) == [
        (0, ("graph",)), (0, ("graph", "query")), (1, ())]
    if one_file:
        assert len([f for f in os.listdir(db_dir) if f.startswith("part-")]) == 1
