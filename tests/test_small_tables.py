"""Writers, readers and keyword lists on tables small enough to state their results."""

import csv
import glob

from paperlens.operators import clustering as M
from paperlens.operators import text as X
from paperlens.sources.sinks import write_jsonl, write_projection
from paperlens.sources.tables import read_counts


def test_projection_files(spark, scratch_dir):
    points = spark.createDataFrame([("cs.A", "d1", 0.5, -1.0, 3), ("cs.B", "d2", 2.0, 0.0, 0)],
                                   "corpus string, doc_id string, X1 double, X2 double, cluster int")
    write_projection(points, scratch_dir + "/points")
    read = lambda corpus: [row for f in glob.glob(f"{scratch_dir}/points/corpus={corpus}/*.csv") for row in csv.reader(open(f))]
    assert read("cs.A") == [["X1", "X2", "Cluster"], ["0.5", "-1.0", "3"]]
    assert read("cs.B") == [["X1", "X2", "Cluster"], ["2.0", "0.0", "0"]]


def test_counts_come_back_typed(spark, scratch_dir):
    counts = spark.createDataFrame([("2001", 5), (None, 7)], "year string, count long")
    write_jsonl(counts, scratch_dir + "/counts")
    back = read_counts(spark, scratch_dir + "/counts", counts.schema)
    assert back.schema == counts.schema and {tuple(r) for r in back.collect()} == {("2001", 5), (None, 7)}


def test_buckets_are_named_by_their_smallest_term(spark):
    terms = spark.createDataFrame([("c", "d", t, 1) for t in ("pear", "fig", "apple", "fig")] + [("e", "d", "pear", 1)],
                                  "corpus string, doc_id string, term string, tf long")
    found = {(r.corpus, r.bucket, r.term, r.n_terms) for r in X.bucket_vocabulary(terms, num_features=1).collect()}
    assert found == {("c", 0, "apple", 3), ("e", 0, "pear", 1)}


def test_keywords_of_a_document_stand_in_bucket_order(spark):
    vectors = spark.createDataFrame([("c", "d", 9, [2, 5, 7], [0.5, 3.0, 1.0]), ("c", "empty", 9, [], [])],
                                    "corpus string, doc_id string, size int, indices array<int>, values array<double>")
    names = spark.createDataFrame([("c", 7, "late"), ("c", 2, "early"), ("x", 5, "other")], "corpus string, bucket int, term string")
    clusters = spark.createDataFrame([("c", "d", 4), ("c", "empty", 1)], "corpus string, doc_id string, cluster int")
    found = {r.doc_id: (r.keywords, r.scores, r.cluster) for r in M.document_keywords(vectors, names, clusters).collect()}
    assert found == {"d": (["early", "", "late"], [0.5, 3.0, 1.0], 4), "empty": ([], [], 1)}
