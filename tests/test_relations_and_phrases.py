"""Author inflow, phrases, cross-listing and topic trends on tables small enough to state their results."""

import math

import pytest
from paperlens.operators import text as X
from paperlens.operators.crosslisting import crosslisting_suggestions

DOCS = "corpus string, doc_id string, abstract string"


def _lexicon(spark, lemmas=(("zzz", "zzz"),), stops=("the",)):
    return (spark.createDataFrame(list(lemmas), "form string, lemma string"),
            spark.createDataFrame([(w,) for w in stops], "word string"))


def test_phrases_end_at_stop_words_numbers_and_punctuation(spark):
    docs = spark.createDataFrame([
        ("c", "1", "Neural networks; neural\nnetwork the neural 3 network"),
        ("c", "2", "deep neural. caf\u00e9 bar"), ("c", "3", None), ("d", "1", "lone")], DOCS)
    found = {r.phrase: (r["count"], r.papers, r.strength)
             for r in X.key_phrases(docs, *_lexicon(spark, [("networks", "network")])).collect()}
    # Four pairs in all, two of them "neural network".
    assert found == {"neural network": (2, 1, pytest.approx((2 - 2 * 2 / 4) / math.sqrt(2))),
                     "deep neural": (1, 1, pytest.approx(0.75)), "caf\u00e9 bar": (1, 1, pytest.approx(0.75))}


def test_a_pair_as_frequent_as_expected_is_no_phrase(spark):
    assert X.key_phrases(spark.createDataFrame([("c", "1", "alone together")], DOCS), *_lexicon(spark)).count() == 0


def test_misplaced_paper_is_suggested_elsewhere(spark):
    docs = spark.createDataFrame(
        [("cs.A", f"a{i}", "graph colour node") for i in range(3)] + [("cs.B", f"b{i}", "query table index") for i in range(3)]
        + [("cs.A", "lost", "query table"), ("cs.C", "single", "query index"), ("cs.A", "empty", None)], DOCS)
    found = {r.doc_id: r for r in crosslisting_suggestions(docs, *_lexicon(spark)).collect()}
    assert {d: r.suggested for d, r in found.items()} == {"lost": "cs.B", "single": "cs.B"}
    assert found["lost"].own_fit == 0 and found["single"].own_fit == 0 and 0.5 < found["lost"].fit < 1
