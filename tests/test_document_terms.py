"""Terms and buckets counted within whole documents."""

from paperlens.operators import text as X

DOCS = "corpus string, doc_id string, abstract string"


def _tables(spark):
    docs = spark.createDataFrame([("c", "1", "Nodes, node the\nGraph"), ("c", "2", None), ("d", "1", "the leaves"),
                                  ("d", "3", "graph graph 7")], DOCS)
    lemmas = spark.createDataFrame([("nodes", "node"), ("leaves", "leaf"), ("leaves", "leave"), ("graph", None)],
                                   "form string, lemma string")
    return docs, lemmas, spark.createDataFrame([("the",), (",",), (None,)], "word string")


def test_terms_are_counted_without_a_shuffle(spark):
    docs, *lexicon = _tables(spark)
    found = X.term_frequencies(docs, *lexicon)
    assert {tuple(r) for r in found.collect()} == {
        ("c", "1", "node", 2), ("c", "1", "graph", 1), ("d", "1", "leaf", 1), ("d", "1", "leave", 1),
        ("d", "3", "graph", 2), ("d", "3", "7", 1)}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_terms_of_one_bucket_add_up(spark):
    docs, *lexicon = _tables(spark)
    counted = X.document_buckets(X.document_terms(docs, *lexicon), num_features=1)
    assert {(r.corpus, r.doc_id, *r.buckets, *r.counts) for r in counted.collect()} == {
        ("c", "1", 0, 3), ("c", "2"), ("d", "1", 0, 2), ("d", "3", 0, 3)}


def test_vectors_from_lists_and_from_rows_are_equal(spark):
    docs, *lexicon = _tables(spark)
    terms = X.document_terms(docs, *lexicon)
    lists = X.weighted_vectors(X.document_buckets(terms))
    rows = X.document_vectors(docs, X.hashed_term_frequencies(X.count_rows(terms, "terms", "term")))
    assert sorted(lists.collect()) == sorted(rows.collect()) and lists.count() == 4


def test_bucket_counts_of_documents_need_no_shuffle(spark):
    docs, *lexicon = _tables(spark)
    found = X.count_rows(X.document_buckets(X.document_terms(docs, *lexicon)), "buckets", "bucket")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 6


def test_phrases_are_counted_without_sorting_words(spark):
    docs, *lexicon = _tables(spark)
    pairs = X._in_documents(X.count_pairs, docs, *lexicon, "corpus string, firsts array<string>, seconds array<string>, counts array<bigint>")
    assert [tuple(r) for r in pairs.where("size(firsts) > 0").collect()] == [("d", ["graph"], ["graph"], [1])]
