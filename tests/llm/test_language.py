"""Language identification: accuracy on texts it did not learn from, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from paperlens.llm.jobs import document_languages, held_out
from paperlens.llm.language import identify_language, train_language_model
from paperlens.sources import read_table


def test_held_out_documents_get_their_language(spark, sf001):
    found = document_languages(spark, sf001)
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang", "text")
    rows = found.where("held_out").join(truth.where("lang is not null"), "doc_id")
    rows = rows.where("text rlike '[a-z]'").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                                   F.avg("score"), F.avg(F.col("accepted").cast("int"))).first()
    assert rows[0] > 0.95 and rows[0] - rows[1] < 0.1 and rows[2] > 0.95
    assert found.count() == truth.count()


def test_predictions_use_only_the_text(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = train_language_model(docs.where(~held_out()))
    other = docs.withColumn("lang", F.lit("xx")).withColumn("source", F.lit(None).cast("string"))
    one, two = (sorted(map(tuple, identify_language(d, model).collect())) for d in (docs, other))
    assert one == two


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 34 !?", None), (4, "the river", "en"), (5, "der Fluss", "de"),
            (6, "漢字 かな", "ja"), (6, "漢字 かな", "ja"), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("s"))
    out = identify_language(docs, train_language_model(docs)).collect()
    assert len(out) == len(rows)
    for r in out:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (r.doc_id in (1, 2, 3)), r
    nothing = docs.limit(0)
    assert identify_language(nothing, train_language_model(nothing)).count() == 0
    assert {r.lang_pred for r in identify_language(docs, train_language_model(nothing)).collect()} == {"und"}


def test_copies_of_a_text_take_one_place_in_the_sample(spark):
    texts = [(f"{word} number {i}", lang) for lang, word in (("en", "river"), ("de", "Fluss")) for i in range(20)]
    schema = "text string, lang string"
    once = train_language_model(spark.createDataFrame(texts, schema), texts_per_language=10)
    often = train_language_model(spark.createDataFrame(texts * 5, schema), texts_per_language=10)
    assert np.array_equal(once.weights, often.weights)
